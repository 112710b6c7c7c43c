-- Each cash line's unbroken runs of overdrawn days.
-- uses: bronze_tables, statement_rows, open_days
WITH days AS (SELECT *, max(day) OVER (PARTITION BY category, line) AS last_open FROM open_days),
overdrawn AS (
    SELECT *,
           day - CAST(row_number() OVER (PARTITION BY category, line ORDER BY day) AS INTEGER)
               AS run
    FROM days WHERE amount < 0
)
SELECT category AS account, line AS line_item, min(day) AS start_date, max(day) AS end_date,
       CAST(count(*) AS INTEGER) AS overdrawn_days, min(amount) AS lowest_balance,
       max(day) < max(last_open) AS recovered
FROM overdrawn
GROUP BY category, line, run
