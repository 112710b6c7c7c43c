-- Valid outlay rows, summed per period, account and line item.
-- uses: bronze_tables, statement_rows
SELECT period_start_date, fiscal_year, category AS account_name, line AS line_item,
       sum(amount) AS consol_cost_amount, count(*) AS account_name_count
FROM valid WHERE table_name = 'outlays'
GROUP BY ALL
