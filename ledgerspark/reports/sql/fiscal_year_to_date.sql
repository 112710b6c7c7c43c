-- Each agency's total for the fiscal year to date, and for the same point a year before.
-- uses: bronze_tables, statement_rows
WITH months AS (
    SELECT category AS agency_name, fiscal_year, period_start_date, sum(amount) AS amount
    FROM revenue_entries GROUP BY ALL
),
running AS (
    SELECT *, sum(amount) OVER (
        PARTITION BY agency_name, fiscal_year ORDER BY period_start_date) AS ytd_amount
    FROM months
)
SELECT *, ytd_amount - prior_ytd_amount AS ytd_change
FROM (
    SELECT running.*, sum(old.amount) AS prior_ytd_amount
    FROM running
    LEFT JOIN months AS old
        ON old.agency_name = running.agency_name
       AND old.fiscal_year = CAST(running.fiscal_year AS HUGEINT) - 1
       AND old.period_start_date + INTERVAL 12 MONTH <= running.period_start_date
    GROUP BY ALL
)
