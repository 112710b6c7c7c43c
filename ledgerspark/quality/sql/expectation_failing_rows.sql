-- The valid rows that break a row-level rule.
-- uses: bronze_tables, statement_rows, rule_cells
SELECT statement_name, arrival_seq, _source, list(rule_id ORDER BY rule_id) AS rule_ids
FROM rule_cells WHERE broken
GROUP BY ALL
