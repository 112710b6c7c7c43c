-- The totals of two written versions, and of a rollback to the first.
-- uses: bronze_tables, statement_rows
SELECT version, fiscal_year, category AS account, operation, version = 2 AS is_current,
       count(*) AS row_count, sum(amount) AS amount_total
FROM (VALUES (0, 'write', 'outlays'), (1, 'write', 'outlays_next'), (2, 'rollback', 'outlays'))
    AS versions (version, operation, table_name)
JOIN valid USING (table_name)
GROUP BY ALL
