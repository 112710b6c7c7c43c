-- The full keys without nulls that several valid rows share.
-- uses: bronze_tables, statement_rows
SELECT table_name, date, fiscal_year, category, line, count(*) AS copies,
       count(DISTINCT amount) AS distinct_amounts, count(DISTINCT _source) AS distinct_sources,
       arg_min(amount, arrival_seq) AS first_amount, arg_max(amount, arrival_seq) AS last_amount,
       min(amount) != max(amount) AS conflict
FROM valid JOIN statements USING (table_name)
WHERE date IS NOT NULL AND fiscal_year IS NOT NULL AND line IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
