-- Each outlay line's months without gaps, with the total of the last twelve.
-- uses: bronze_tables, statement_rows
WITH months AS (
    SELECT category, line, period_start_date AS reported, sum(amount) AS total
    FROM outlay_entries GROUP BY ALL
),
calendar AS (
    SELECT category AS account, line AS line_item,
           CAST(unnest(generate_series(min(reported), max(reported), INTERVAL 1 MONTH)) AS DATE)
               AS period_start_date
    FROM months GROUP BY category, line
)
SELECT calendar.*, coalesce(total, 0) AS amount,
       coalesce(sum(total) OVER twelve, 0) AS ttm_amount,
       CAST(count(total) OVER twelve AS INTEGER) AS months_reported
FROM calendar
LEFT JOIN months
    ON category = account AND line IS NOT DISTINCT FROM line_item AND reported = period_start_date
WINDOW twelve AS (PARTITION BY account, line_item ORDER BY period_start_date ROWS 11 PRECEDING)
