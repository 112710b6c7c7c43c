-- The valid outlay rows that only one extract has, as multisets.
-- uses: bronze_tables, statement_rows
WITH figures AS (
    SELECT table_name, date, fiscal_year, category AS account, line AS line_item,
           amount AS consol_cost
    FROM valid
),
old AS (SELECT * EXCLUDE (table_name) FROM figures WHERE table_name = 'outlays'),
new AS (SELECT * EXCLUDE (table_name) FROM figures WHERE table_name = 'outlays_next')
SELECT *, 'added' AS change, count(*) AS copies FROM (FROM new EXCEPT ALL FROM old) GROUP BY ALL
UNION ALL
SELECT *, 'removed', count(*) FROM (FROM old EXCEPT ALL FROM new) GROUP BY ALL
