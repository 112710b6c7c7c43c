-- Each period's valid rows per statement, and whether the dimension has it.
-- uses: bronze_tables, statement_rows, star_models
SELECT valid.fiscal_year, valid.period_start_date,
       count(*) FILTER (table_name = 'revenues') AS revenue_rows,
       count(*) FILTER (table_name = 'outlays') AS outlay_rows,
       count(*) FILTER (table_name = 'cash_balance') AS cash_rows,
       period_id IS NOT NULL AS in_dimension
FROM valid
JOIN statements USING (table_name)
LEFT JOIN periods ON periods.fiscal_year IS NOT DISTINCT FROM valid.fiscal_year
                 AND periods.period_start_date IS NOT DISTINCT FROM valid.period_start_date
GROUP BY ALL
