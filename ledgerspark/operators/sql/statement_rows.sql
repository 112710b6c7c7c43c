-- Shared: typed rows, valid rows, Silver rows, entries and readings of `bronze`.
statements (table_name, place) AS (VALUES ('revenues', 1), ('outlays', 2), ('cash_balance', 3)),
stripped AS (
    SELECT table_name, arrival_seq, _ingested_at, _source, record_date,
           regexp_replace(
               COLUMNS(['stmt_fiscal_year', 'category_text', 'line_text', 'amount_text']),
               '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')
    FROM bronze
),
numbers AS (
    SELECT *,
           replace(amount_text, ',', '') AS digits,
           CASE WHEN regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN
               CASE WHEN abs(try_cast(digits AS DOUBLE)) < 1e-5 THEN 0
                    ELSE try_cast(digits AS DECIMAL(28, 4)) END END AS amount,
           CASE WHEN regexp_full_match(stmt_fiscal_year, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(stmt_fiscal_year AS DECIMAL(38, 18)) END AS year_number
    FROM stripped
),
typed AS (
    SELECT table_name, arrival_seq, _ingested_at, _source,
           CASE WHEN regexp_full_match(record_date, '\d{4}-\d{2}-\d{2}')
                     AND record_date NOT LIKE '0000%'
                THEN try_cast(record_date AS DATE) END AS date,
           CAST(date_trunc('month', date) AS DATE) AS period_start_date,
           CAST((month(date) + 2) % 12 // 3 + 1 AS INTEGER) AS fiscal_quarter,
           CASE WHEN year_number = floor(year_number)
                THEN try_cast(year_number AS BIGINT) END AS fiscal_year,
           category_text AS category, line_text AS line, amount,
           category IS NOT NULL AND amount IS NOT NULL
               AND (table_name != 'revenues' OR (date IS NOT NULL AND fiscal_year IS NOT NULL))
               AS is_valid,
           CASE WHEN table_name = 'revenues' THEN category ELSE line END AS short_key
    FROM numbers
),
valid AS (SELECT * FROM typed WHERE is_valid),
silver AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY table_name, short_key ORDER BY arrival_seq) = 1
),
entries AS (
    SELECT * FROM valid
    WHERE date IS NOT NULL AND fiscal_year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY table_name, date, fiscal_year, category, line ORDER BY arrival_seq) = 1
),
revenue_entries AS (SELECT * FROM entries WHERE table_name = 'revenues'),
outlay_entries AS (SELECT * FROM entries WHERE table_name = 'outlays'),
next_outlay_entries AS (SELECT * FROM entries WHERE table_name = 'outlays_next'),
readings AS (
    SELECT * FROM entries
    WHERE table_name = 'cash_balance'
    QUALIFY row_number() OVER (PARTITION BY category, line, date ORDER BY arrival_seq) = 1
)
