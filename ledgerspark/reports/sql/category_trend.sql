-- Each agency's months in fiscal years 2023 and 2024, and the change between them.
-- uses: bronze_tables, statement_rows
SELECT category AS agency_name, fiscal_year, period_start_date,
       CAST(row_number() OVER in_order AS INTEGER) AS point_no, total AS amount,
       total - lag(total) OVER in_order AS change
FROM (
    SELECT category, fiscal_year, period_start_date, sum(amount) AS total
    FROM revenue_entries WHERE fiscal_year IN (2023, 2024)
    GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY category ORDER BY fiscal_year, period_start_date)
