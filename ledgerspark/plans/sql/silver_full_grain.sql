-- The entries of all three statements.
-- uses: bronze_tables, statement_rows
SELECT table_name, date, fiscal_year, category, line, amount, arrival_seq, _ingested_at, _source
FROM entries JOIN statements USING (table_name)
