-- Every version of each outlay figure across the two extracts.
-- uses: bronze_tables, statement_rows, matched_entries
WITH timed AS (
    SELECT *, (SELECT max(_ingested_at) FROM bronze
               WHERE table_name IN ('outlays', 'outlays_next')) AS refreshed
    FROM matched
)
SELECT *, valid_to IS NULL AS is_current
FROM (
    SELECT date, fiscal_year, account, line_item, 1 AS version, old_amount AS consol_cost,
           old_time AS valid_from, if(last_action = 'unchanged', NULL, refreshed) AS valid_to
    FROM timed WHERE last_action != 'inserted'
    UNION ALL
    SELECT date, fiscal_year, account, line_item, if(last_action = 'updated', 2, 1), new_amount,
           refreshed, NULL
    FROM timed WHERE last_action IN ('inserted', 'updated')
)
