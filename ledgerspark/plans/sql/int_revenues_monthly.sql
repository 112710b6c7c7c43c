-- Valid net cost rows, summed per period and department.
-- uses: bronze_tables, statement_rows
SELECT period_start_date, fiscal_year, category AS us_department_name,
       sum(amount) AS net_cost_month, count(*) AS department_count
FROM valid WHERE table_name = 'revenues'
GROUP BY ALL
