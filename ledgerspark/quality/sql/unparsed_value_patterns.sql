-- The shapes of the raw values that parse to null.
-- uses: bronze_tables, statement_rows
WITH pairs AS (
    SELECT bronze.*, date, fiscal_year, amount
    FROM bronze JOIN typed USING (table_name, arrival_seq) JOIN statements USING (table_name)
),
lost AS (
    SELECT *, 'record_date' AS field_name, record_date AS raw FROM pairs WHERE date IS NULL
    UNION ALL
    SELECT *, 'stmt_fiscal_year', stmt_fiscal_year FROM pairs WHERE fiscal_year IS NULL
    UNION ALL
    SELECT *, CASE table_name WHEN 'revenues' THEN 'net_cost_bil_amt'
                              WHEN 'outlays' THEN 'consolidated_bil_amt'
                              ELSE 'position_bil_amt' END, amount_text
    FROM pairs WHERE amount IS NULL
)
SELECT table_name, field_name,
       regexp_replace(regexp_replace(raw, '[A-Za-z]+', 'a', 'g'), '[0-9]+', '9', 'g') AS pattern,
       count(*) AS row_count, count(DISTINCT _source) AS source_count,
       arg_min(raw, arrival_seq) AS example
FROM lost WHERE raw IS NOT NULL
GROUP BY ALL
