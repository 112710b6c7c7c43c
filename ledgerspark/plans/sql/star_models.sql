-- Shared: the monthly sums, the period dimension and both facts, built from `silver`.
monthly AS (
    SELECT table_name, period_start_date, fiscal_year, category,
           if(table_name = 'outlays', line, NULL) AS line_item,
           sum(amount) AS amount, count(*) AS row_count
    FROM silver
    WHERE table_name IN ('revenues', 'outlays')
    GROUP BY ALL
),
periods AS (
    SELECT row_number() OVER (ORDER BY period_start_date NULLS LAST, fiscal_year NULLS LAST)
               AS period_id,
           period_start_date, fiscal_year,
           'FY' || fiscal_year AS fiscal_year_label,
           fiscal_year_label || '-Q1' AS fiscal_quarter_label,
           monthname(period_start_date) || printf(' %04d', year(period_start_date))
               AS calendar_month_label
    FROM (SELECT DISTINCT period_start_date, fiscal_year FROM monthly)
),
facts AS (
    SELECT if(table_name = 'revenues', 'fct_revenue', 'fct_outlays') AS fact_name, period_id,
           monthly.period_start_date, fiscal_year_label, fiscal_quarter_label,
           calendar_month_label, fiscal_year, category, amount, row_count
    FROM monthly LEFT JOIN periods USING (fiscal_year)
)
