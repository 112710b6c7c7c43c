-- Per fiscal year, the ten largest changes in an agency's second quarter.
-- uses: bronze_tables, statement_rows
WITH quarters AS (
    SELECT fiscal_year, category, sum(amount) AS amount
    FROM revenue_entries WHERE month(date) BETWEEN 1 AND 3
    GROUP BY ALL
),
changes AS (
    SELECT now.fiscal_year, now.category AS agency_name, now.amount, old.amount AS prior_amount,
           now.amount - old.amount AS variance
    FROM quarters AS now
    JOIN quarters AS old
        ON old.category = now.category AND old.fiscal_year = CAST(now.fiscal_year AS HUGEINT) - 1
)
SELECT fiscal_year,
       CAST(row_number() OVER (PARTITION BY fiscal_year ORDER BY abs(variance) DESC, agency_name)
            AS INTEGER) AS rank,
       agency_name, amount, prior_amount, variance,
       CAST(variance AS DOUBLE) / nullif(abs(prior_amount), 0) AS variance_ratio
FROM changes
QUALIFY rank <= 10
