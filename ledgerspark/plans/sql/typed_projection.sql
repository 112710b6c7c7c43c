-- Every Bronze row in the typed form.
-- uses: bronze_tables, statement_rows
SELECT table_name, arrival_seq, date, fiscal_year, category, line, amount
FROM typed JOIN statements USING (table_name)
