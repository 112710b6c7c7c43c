-- How each account's yearly total moved between the extracts.
-- uses: bronze_tables, statement_rows, matched_entries
SELECT fiscal_year, account, coalesce(sum(old_amount), 0) AS old_total,
       sum(if(last_action = 'inserted', new_amount, 0)) AS added_amount,
       sum(if(last_action = 'withdrawn', old_amount, 0)) AS withdrawn_amount,
       sum(if(last_action = 'updated', new_amount - old_amount, 0)) AS corrected_amount,
       coalesce(sum(new_amount), 0) AS new_total,
       count(*) FILTER (last_action != 'unchanged') AS changed_keys
FROM matched
GROUP BY ALL
