-- Each account's position on every day on which one of its lines is open.
-- uses: bronze_tables, statement_rows, open_days
SELECT category AS account_name, day AS balance_date, sum(amount) AS position_amount,
       count(*) AS open_series, count(*) FILTER (day = read_on) AS reported_series
FROM open_days
GROUP BY ALL
