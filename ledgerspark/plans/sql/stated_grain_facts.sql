-- Shared: entries summed per period and category, with that one period's id and true labels.
stated_facts AS (
    SELECT if(table_name = 'revenues', 'fct_revenue', 'fct_outlays') AS fact_name,
           dense_rank() OVER (ORDER BY period_start_date, fiscal_year) AS period_id,
           period_start_date,
           format('FY{}', fiscal_year) AS fiscal_year_label,
           format('FY{}-Q{}', fiscal_year, fiscal_quarter) AS fiscal_quarter_label,
           format('{} {:04d}', monthname(period_start_date), year(period_start_date))
               AS calendar_month_label,
           fiscal_year, category, sum(amount) AS amount, count(*) AS row_count
    FROM entries WHERE table_name IN ('revenues', 'outlays')
    GROUP BY table_name, period_start_date, fiscal_year, fiscal_quarter, category
)
