-- Bad net cost records per source and week of loading.
-- uses: bronze_tables, statement_rows
SELECT *, 20 * (invalid_rows + out_of_range_rows) > row_count AS alert
FROM (
    SELECT CAST(date_trunc('week', _ingested_at) AS TIMESTAMP) AS window_start, _source,
           count(*) AS row_count, count(*) FILTER (NOT is_valid) AS invalid_rows,
           count(*) FILTER (is_valid AND fiscal_year NOT BETWEEN 2020 AND 2030) AS out_of_range_rows
    FROM typed WHERE table_name = 'revenues'
    GROUP BY ALL
)
