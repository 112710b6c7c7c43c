-- The outlay entries after the next extract has been merged in.
-- uses: bronze_tables, statement_rows, matched_entries
SELECT date, fiscal_year, account, line_item,
       if(is_new, new_amount, old_amount) AS consol_cost,
       if(is_new, new_time, old_time) AS _ingested_at,
       if(is_new, new_source, old_source) AS _source, last_action
FROM (SELECT *, last_action IN ('inserted', 'updated') AS is_new FROM matched)
