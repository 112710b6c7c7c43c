-- Each outlay load's verdict.
-- uses: bronze_tables, statement_rows
SELECT * EXCLUDE (total), valid_rows > 0 AND failed_rows = 0 AS published,
       if(published, total, NULL) AS published_total
FROM (
    SELECT _source, _ingested_at, count(*) AS rows_in, count(*) FILTER (is_valid) AS valid_rows,
           count(*) FILTER (is_valid AND (
               date IS NULL OR coalesce(fiscal_year, 0) NOT BETWEEN 2020 AND 2030)) AS failed_rows,
           sum(amount) FILTER (is_valid) AS total
    FROM typed WHERE table_name = 'outlays'
    GROUP BY ALL
)
