-- The model tests of a run at the stated grain and of one at the default, and what each publishes.
-- uses: response_pages, landed_records, statement_rows, star_models, model_rows, stated_grain_facts
WITH run_rows AS (
    SELECT 1 AS run_no, *, true AS is_row
    FROM models JOIN (
        SELECT 'staging' AS layer, table_name AS built_from, date, fiscal_year, category
        FROM entries
        UNION ALL BY NAME
        SELECT DISTINCT 'intermediate' AS layer, table_name AS built_from, period_start_date,
               fiscal_year, category, if(table_name = 'outlays', line, NULL) AS line_item
        FROM entries
        UNION ALL BY NAME
        SELECT DISTINCT 'marts' AS layer, 'periods' AS built_from, period_id, period_start_date,
               fiscal_year_label, fiscal_quarter_label
        FROM stated_facts
        UNION ALL BY NAME SELECT 'marts' AS layer, fact_name AS built_from, * FROM stated_facts
    ) USING (layer, built_from)
    UNION ALL BY NAME SELECT 2 AS run_no, * FROM model_rows
),
runs AS (
    SELECT run_no FROM (VALUES (1), (2)) AS t (run_no)
    WHERE (SELECT count(DISTINCT table_name) FROM bronze JOIN statements USING (table_name)) = 3
    EXCEPT
    SELECT run_no FROM run_rows WHERE layer = 'staging' AND fiscal_year NOT BETWEEN 2020 AND 2030
),
counted AS (
    -- Per declared test, the rows that pass it. Period ids are numbered, so they never repeat.
    SELECT run_no, model_name, models.layer, count(is_row) AS built, sum(amount) AS total,
           CASE WHEN model_name LIKE 'stg%' THEN [count(date), count(category), count(fiscal_year)]
                WHEN model_name LIKE 'int%' THEN [count(period_start_date), count(category)]
                WHEN model_name LIKE 'fct%' THEN [count(period_id), count(category)]
                ELSE [count(period_id), count(period_start_date), count(fiscal_year_label),
                      count(fiscal_quarter_label), count(DISTINCT period_id)] END AS passing
    FROM runs CROSS JOIN models LEFT JOIN run_rows USING (run_no, model_name)
    GROUP BY run_no, model_name, models.layer
),
tested AS (
    SELECT *, bool_and(list_min(passing) = built) OVER (PARTITION BY run_no) AS published,
           layer = 'marts' AND published AS is_shown
    FROM counted
)
SELECT run_no, model_name, built AS row_count, len(passing) AS tests_total,
       len(list_filter(passing, lambda good: good = built)) AS tests_passed,
       CAST(len(passing) * built - list_sum(passing) AS BIGINT) AS failures, published,
       arg_max(built, run_no) FILTER (is_shown) OVER so_far AS visible_rows,
       arg_max_null(total, run_no) FILTER (is_shown) OVER so_far AS visible_total
FROM tested
WINDOW so_far AS (PARTITION BY model_name ORDER BY run_no)
