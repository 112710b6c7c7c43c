-- Each agency's fiscal year with its four quarters side by side.
-- uses: bronze_tables, statement_rows
SELECT fiscal_year, category AS agency_name,
       sum(amount) FILTER (month(date) BETWEEN 10 AND 12) AS q1,
       sum(amount) FILTER (month(date) BETWEEN 1 AND 3) AS q2,
       sum(amount) FILTER (month(date) BETWEEN 4 AND 6) AS q3,
       sum(amount) FILTER (month(date) BETWEEN 7 AND 9) AS q4,
       sum(amount) AS year_total
FROM revenue_entries
GROUP BY ALL
