-- Each fiscal year's money in Bronze, Silver and the facts.
-- uses: bronze_tables, statement_rows, star_models
WITH layers AS (
    SELECT table_name, typed.fiscal_year,
           coalesce(sum(typed.amount), 0) AS bronze_total,
           coalesce(sum(typed.amount) FILTER (NOT typed.is_valid), 0) AS invalid_amount,
           coalesce(sum(typed.amount) FILTER (typed.is_valid AND silver.amount IS NULL), 0)
               AS duplicate_amount,
           coalesce(sum(silver.amount), 0) AS silver_total
    FROM typed LEFT JOIN silver USING (table_name, arrival_seq)
    WHERE table_name IN ('revenues', 'outlays')
    GROUP BY ALL
)
SELECT *,
       (SELECT count(*) FROM periods WHERE periods.fiscal_year = layers.fiscal_year)
           AS period_count,
       (SELECT coalesce(sum(amount), 0) FROM facts
        WHERE facts.fiscal_year IS NOT DISTINCT FROM layers.fiscal_year
          AND fact_name = if(table_name = 'revenues', 'fct_revenue', 'fct_outlays')) AS fact_total
FROM layers
