-- Each cash line's latest reading, and its change from the one before.
-- uses: bronze_tables, statement_rows
SELECT category AS account, line AS line_item, date AS balance_date, amount AS position_amount,
       lag(date) OVER by_date AS previous_date,
       CAST(amount - lag(amount) OVER by_date AS DECIMAL(38, 4)) AS movement
FROM readings
WINDOW by_date AS (PARTITION BY category, line ORDER BY date)
QUALIFY lead(date) OVER by_date IS NULL
