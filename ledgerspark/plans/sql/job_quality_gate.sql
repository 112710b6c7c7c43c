-- Per Silver table, its fiscal years outside 2020 to 2030, and the verdict on all tables.
-- uses: bronze_tables, statement_rows
WITH checked AS (
    SELECT table_name, place, count(arrival_seq) AS row_count,
           count(arrival_seq) - count(fiscal_year) AS null_count,
           count(*) FILTER (fiscal_year NOT BETWEEN 2020 AND 2030) AS failed_count
    FROM statements LEFT JOIN silver USING (table_name)
    GROUP BY ALL
)
SELECT * EXCLUDE (place), failed_count = 0 AS success,
       (SELECT coalesce(string_agg(table_name, ', ' ORDER BY place), '')
        FROM checked WHERE failed_count > 0) AS failed_tables,
       (SELECT sum(failed_count) = 0 FROM checked) AS gold_allowed
FROM checked
