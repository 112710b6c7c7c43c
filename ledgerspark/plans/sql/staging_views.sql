-- The columns and rows of the three staging views.
-- uses: bronze_tables, statement_rows
SELECT 'stg_' || table_name AS view_name,
       CASE table_name
           WHEN 'revenues' THEN 'cost_date,us_department_name,net_department_cost'
           WHEN 'outlays' THEN 'operations_date,account_name,line_item,consolidated_ops_cost'
           ELSE 'cash_balance_date,account_name,line_item,position_amount'
       END || ',fiscal_year,_ingested_at,_source' AS view_columns,
       date AS report_date, category, if(table_name = 'revenues', NULL, line) AS line_item,
       amount, fiscal_year, _ingested_at, _source
FROM silver JOIN statements USING (table_name)
