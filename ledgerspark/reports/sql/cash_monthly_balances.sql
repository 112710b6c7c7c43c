-- Each cash line's opening, closing, lowest and average balance per month.
-- uses: bronze_tables, statement_rows, open_days
SELECT category AS account, line AS line_item, period_start_date,
       CAST(count(*) AS INTEGER) AS open_days,
       lag(arg_max(amount, day)) OVER (PARTITION BY category, line ORDER BY period_start_date)
           AS opening_balance,
       arg_max(amount, day) AS closing_balance, min(amount) AS lowest_balance,
       CAST(sum(amount) AS DOUBLE) / count(*) AS average_balance,
       CAST(count(*) FILTER (amount < 0) AS INTEGER) AS overdrawn_days
FROM (SELECT *, CAST(date_trunc('month', day) AS DATE) AS period_start_date FROM open_days)
GROUP BY category, line, period_start_date
