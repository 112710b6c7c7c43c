-- Each rule's outcome, and the totals of its suite.
-- uses: bronze_tables, statement_rows, rule_cells
WITH per_value AS (
    SELECT rule_id, count(*) AS copies,
           if(check_type = 'unique', CAST(count(cell) > 1 AS BIGINT), count(*) FILTER (broken))
               AS failures
    FROM rule_cells GROUP BY rule_id, check_type, cell
),
counted AS (
    SELECT rule_id, CAST(coalesce(sum(copies), 0) AS BIGINT) AS row_count,
           CAST(coalesce(sum(failures), 0) AS BIGINT) AS failed_count
    FROM usable_rules LEFT JOIN per_value USING (rule_id)
    GROUP BY rule_id
)
SELECT rule_id, statement_name, checked_column, check_type, row_count, failed_count,
       CASE WHEN failed_count IS NULL THEN 'error'
            WHEN failed_count = 0 THEN 'passed' ELSE 'failed' END AS outcome,
       count(*) OVER suite AS suite_total,
       count(*) FILTER (failed_count = 0) OVER suite AS suite_passed
FROM quality_rules LEFT JOIN counted USING (rule_id)
WINDOW suite AS (PARTITION BY statement_name)
