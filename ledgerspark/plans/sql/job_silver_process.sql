-- Per statement, the rows that cleaning reads, drops and keeps.
-- uses: bronze_tables, statement_rows
SELECT table_name,
       count(typed.arrival_seq) AS rows_in,
       count(*) FILTER (NOT typed.is_valid) AS null_drops,
       count(*) FILTER (typed.is_valid AND silver.arrival_seq IS NULL) AS duplicate_drops,
       count(silver.arrival_seq) AS rows_out,
       sum(silver.amount) AS amount_total
FROM statements LEFT JOIN typed USING (table_name) LEFT JOIN silver USING (table_name, arrival_seq)
GROUP BY table_name
