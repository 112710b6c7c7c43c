-- Each account's change from the year before, by new, ended, risen and fallen line items.
-- uses: bronze_tables, statement_rows
WITH items AS (
    SELECT category, line, CAST(fiscal_year AS HUGEINT) + shift AS year,
           sum(amount) FILTER (shift = 1) AS old, sum(amount) FILTER (shift = 0) AS now
    FROM (SELECT *, unnest([0, 1]) AS shift FROM outlay_entries)
    GROUP BY ALL
)
SELECT category AS account, CAST(year AS BIGINT) AS fiscal_year, sum(old) AS prior_total,
       sum(if(old IS NULL, now, 0)) AS new_items,
       sum(if(now IS NULL, -old, 0)) AS ended_items,
       sum(if(now > old, now - old, 0)) AS increases,
       sum(if(now < old, now - old, 0)) AS decreases,
       sum(now) AS current_total
FROM items
GROUP BY category, year
HAVING count(old) > 0 AND count(now) > 0
