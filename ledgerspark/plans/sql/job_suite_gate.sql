-- Each Silver table's verdict under its own rules.
-- uses: bronze_tables, statement_rows, rule_cells
WITH on_silver AS (
    SELECT * FROM usable_rules WHERE checked_column != 'line_nbr'
),
cells AS (
    SELECT rule_id, check_type, min_value, max_value,
           CASE role WHEN 'fiscal_year' THEN fiscal_year WHEN 'amount' THEN amount END AS number,
           CASE role WHEN 'date' THEN CAST(date AS VARCHAR) WHEN 'category' THEN category
                     WHEN 'line' THEN line ELSE CAST(number AS VARCHAR) END AS cell
    FROM on_silver JOIN silver ON table_name = statement_name
),
passed AS (
    SELECT rule_id FROM on_silver
    EXCEPT
    SELECT rule_id FROM cells
    QUALIFY CASE check_type WHEN 'not_null' THEN cell IS NULL
                            WHEN 'between' THEN number < min_value OR number > max_value
                            ELSE count(cell) OVER (PARTITION BY rule_id, cell) > 1 END
),
tallies AS (
    SELECT table_name, count(rules.rule_id) AS checks_total, count(passed.rule_id) AS checks_passed,
           coalesce(list(rules.rule_id ORDER BY rules.rule_id)
               FILTER (rules.rule_id IS NOT NULL AND passed.rule_id IS NULL), []) AS failed_rule_ids
    FROM statements
    LEFT JOIN quality_rules AS rules ON statement_name = table_name
    LEFT JOIN passed ON passed.rule_id = rules.rule_id
    GROUP BY table_name
)
SELECT table_name,
       (SELECT count(*) FROM silver WHERE silver.table_name = tallies.table_name) AS row_count,
       checks_total, checks_passed, failed_rule_ids,
       CASE checks_total WHEN 0 THEN 'unchecked' WHEN checks_passed THEN 'passed'
                         ELSE 'failed' END AS verdict,
       bool_and(checks_total = checks_passed) OVER () AS gold_allowed
FROM tallies
