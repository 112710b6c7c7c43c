-- Shared: the eight models, and the rows of all of them in one shape.
models (model_name, layer, built_from) AS (
    VALUES ('stg_revenues', 'staging', 'revenues'),
           ('stg_outlays', 'staging', 'outlays'),
           ('stg_cash_balance', 'staging', 'cash_balance'),
           ('int_revenues_monthly', 'intermediate', 'revenues'),
           ('int_outlays_by_category', 'intermediate', 'outlays'),
           ('dim_fiscal_period', 'marts', 'periods'),
           ('fct_revenue', 'marts', 'fct_revenue'),
           ('fct_outlays', 'marts', 'fct_outlays')
),
model_rows AS (
    SELECT *, true AS is_row
    FROM models JOIN (
        SELECT 'staging' AS layer, table_name AS built_from, date, fiscal_year, category, amount
        FROM silver
        UNION ALL BY NAME SELECT 'intermediate' AS layer, table_name AS built_from, * FROM monthly
        UNION ALL BY NAME SELECT 'marts' AS layer, 'periods' AS built_from, * FROM periods
        UNION ALL BY NAME SELECT 'marts' AS layer, fact_name AS built_from, * FROM facts
    ) USING (layer, built_from)
)
