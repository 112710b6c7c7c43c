-- The failures of each declared model test.
-- uses: bronze_tables, statement_rows, star_models, model_rows
WITH declared AS (
    SELECT model_name, unnest(names) AS column_name
    FROM (VALUES
        ('stg_revenues', ['cost_date', 'us_department_name', 'fiscal_year']),
        ('stg_outlays', ['operations_date', 'account_name', 'fiscal_year']),
        ('stg_cash_balance', ['cash_balance_date', 'account_name', 'fiscal_year']),
        ('int_revenues_monthly', ['period_start_date', 'us_department_name']),
        ('int_outlays_by_category', ['period_start_date', 'account_name']),
        ('dim_fiscal_period',
         ['period_id', 'period_start_date', 'fiscal_year_label', 'fiscal_quarter_label']),
        ('fct_revenue', ['period_id', 'us_department_name']),
        ('fct_outlays', ['period_id', 'account_name'])
    ) AS t (model_name, names)
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT model_name, column_name, 'not_null' AS test_name,
           count(is_row) FILTER (CASE
               WHEN column_name = 'period_id' THEN period_id IS NULL
               WHEN column_name = 'period_start_date' THEN period_start_date IS NULL
               WHEN column_name = 'fiscal_year' THEN fiscal_year IS NULL
               WHEN column_name = 'fiscal_year_label' THEN fiscal_year_label IS NULL
               WHEN column_name = 'fiscal_quarter_label' THEN fiscal_quarter_label IS NULL
               WHEN column_name LIKE '%date' THEN date IS NULL
               ELSE category IS NULL END) AS failures
    FROM declared LEFT JOIN model_rows USING (model_name)
    GROUP BY model_name, column_name
    UNION ALL
    SELECT 'dim_fiscal_period', 'period_id', 'unique', count(*)
    FROM (SELECT period_id FROM periods GROUP BY period_id HAVING count(period_id) > 1)
)
