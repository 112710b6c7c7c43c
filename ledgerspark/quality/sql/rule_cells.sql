-- Shared: the rules that can run, and each paired with every value that it checks.
known_columns AS (
    SELECT statement_name, unnest(['date', 'fiscal_year'] || names) AS checked_column,
           unnest(['date', 'fiscal_year', 'category', 'line', 'amount']) AS role
    FROM (VALUES ('revenues', ['agency_name', 'line_nbr', 'net_cost']),
                 ('outlays', ['account', 'line_item', 'consol_cost']),
                 ('cash_balance', ['account', 'line_item', 'position_amt'])
    ) AS t (statement_name, names)
),
usable_rules AS (
    SELECT * FROM quality_rules JOIN known_columns USING (statement_name, checked_column)
    WHERE check_type IN ('not_null', 'unique')
       OR (check_type = 'between' AND role IN ('fiscal_year', 'amount'))
),
rule_cells AS (
    SELECT rule_id, statement_name, check_type, arrival_seq, _source,
           CASE role WHEN 'fiscal_year' THEN fiscal_year WHEN 'amount' THEN amount END AS number,
           CASE role WHEN 'date' THEN CAST(date AS VARCHAR) WHEN 'category' THEN category
                     WHEN 'line' THEN line ELSE CAST(number AS VARCHAR) END AS cell,
           CASE check_type WHEN 'not_null' THEN cell IS NULL
                           WHEN 'between' THEN number < min_value OR number > max_value
           END AS broken
    FROM usable_rules JOIN valid ON table_name = statement_name
)
