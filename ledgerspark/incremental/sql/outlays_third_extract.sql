-- Every version of each outlay figure across three extracts, with its key's last merged row.
-- uses: bronze_tables, statement_rows
WITH extracts (table_name, load) AS (
    VALUES ('outlays', 1), ('outlays_next', 2), ('outlays_third', 3)
),
refreshes AS (
    SELECT load, max(max(_ingested_at)) OVER (ORDER BY load) AS refreshed
    FROM extracts LEFT JOIN bronze USING (table_name) GROUP BY load
),
loaded AS (
    SELECT *,
           {'date': date, 'fiscal_year': fiscal_year, 'account': category, 'line_item': line} AS key
    FROM entries JOIN extracts USING (table_name)
),
changes AS (
    SELECT key, load, amount, _ingested_at, _source, refreshed,
           lag(amount) OVER by_load AS before, count(amount) OVER by_load AS times_present
    FROM (SELECT DISTINCT key FROM loaded) CROSS JOIN refreshes LEFT JOIN loaded USING (key, load)
    WINDOW by_load AS (PARTITION BY key ORDER BY load)
    QUALIFY amount IS DISTINCT FROM before
)
SELECT key.date, key.fiscal_year, key.account, key.line_item,
       CAST(count(amount) OVER by_load AS INTEGER) AS version, amount AS consol_cost,
       if(load = 1, _ingested_at, refreshed) AS valid_from,
       lead(refreshed) OVER by_load AS valid_to, valid_to IS NULL AS is_current,
       arg_max(CASE WHEN amount IS NULL THEN 'withdrawn' WHEN load < 3 THEN 'unchanged'
                    WHEN before IS NOT NULL THEN 'updated'
                    WHEN times_present > 1 THEN 'reinstated' ELSE 'inserted' END, load)
           OVER whole AS last_action,
       arg_max(_ingested_at, load) OVER whole AS _ingested_at,
       arg_max(_source, load) OVER whole AS _source
FROM changes
WINDOW by_load AS (PARTITION BY key ORDER BY load), whole AS (PARTITION BY key)
QUALIFY amount IS NOT NULL
