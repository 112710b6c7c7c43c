-- The monthly mart of the next extract, with the load that last changed each group.
-- uses: bronze_tables, statement_rows
WITH marts AS (
    SELECT table_name, period_start_date, fiscal_year, category AS account_name,
           sum(amount) AS amount_total, count(*) AS entry_count
    FROM entries WHERE table_name IN ('outlays', 'outlays_next')
    GROUP BY ALL
)
SELECT * EXCLUDE (table_name), min(if(table_name = 'outlays', 1, 2)) AS last_changed_load
FROM marts
GROUP BY ALL
HAVING bool_or(table_name = 'outlays_next')
