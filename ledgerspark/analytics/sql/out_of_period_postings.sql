-- Per fiscal year and category, the entries that are dated outside that year.
-- uses: bronze_tables, statement_rows
SELECT table_name, fiscal_year, category, sum(amount) AS year_total,
       sum(if(booked_in < fiscal_year, amount, 0)) AS booked_early,
       sum(if(booked_in > fiscal_year, amount, 0)) AS booked_late,
       count(*) FILTER (booked_in != fiscal_year) AS outside_entries,
       CAST(sum(abs(amount)) FILTER (booked_in != fiscal_year) AS DOUBLE)
           / nullif(sum(abs(amount)), 0) AS outside_share
FROM (SELECT *, year(date) + if(month(date) >= 10, 1, 0) AS booked_in FROM entries)
WHERE table_name IN ('revenues', 'outlays')
GROUP BY table_name, fiscal_year, category
HAVING outside_entries > 0
