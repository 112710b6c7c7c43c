-- The months that lie more than ten median deviations from their agency's median.
-- uses: bronze_tables, statement_rows
WITH months AS (
    SELECT category AS agency_name, period_start_date, sum(amount) AS amount
    FROM revenue_entries GROUP BY ALL
),
centres AS (
    SELECT agency_name, (sorted[(n + 1) // 2] + sorted[n // 2 + 1]) * 0.5 AS centre
    FROM (SELECT agency_name, list(amount ORDER BY amount) AS sorted, count(*) AS n
          FROM months GROUP BY ALL)
    WHERE n >= 12
),
distances AS (
    SELECT *, abs(amount - centre) AS distance FROM months JOIN centres USING (agency_name)
),
spreads AS (
    SELECT agency_name, (sorted[(n + 1) // 2] + sorted[n // 2 + 1]) * 0.5 AS spread
    FROM (SELECT agency_name, list(distance ORDER BY distance) AS sorted, count(*) AS n
          FROM distances GROUP BY ALL)
)
SELECT agency_name, period_start_date, amount, CAST(centre AS DOUBLE) AS median_amount,
       CAST(spread AS DOUBLE) AS median_deviation, CAST(amount - centre AS DOUBLE) / spread AS score
FROM distances JOIN spreads USING (agency_name)
WHERE spread > 0 AND distance > 10 * spread
