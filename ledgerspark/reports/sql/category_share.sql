-- Each agency's share of its fiscal year, with rank and cumulative share.
-- uses: bronze_tables, statement_rows
SELECT *, sum(amount) OVER whole_year AS year_total,
       CAST(amount AS DOUBLE) / nullif(sum(amount) OVER whole_year, 0) AS share,
       row_number() OVER ranked AS rank,
       CAST(sum(amount) OVER ranked AS DOUBLE) / nullif(sum(amount) OVER whole_year, 0)
           AS cumulative_share
FROM (
    SELECT fiscal_year, category AS agency_name, sum(amount) AS amount
    FROM revenue_entries GROUP BY ALL
)
WINDOW whole_year AS (PARTITION BY fiscal_year),
       ranked AS (PARTITION BY fiscal_year ORDER BY amount DESC, agency_name)
