-- Each source's delivery lag per statement, and whether it has gone quiet.
-- uses: bronze_tables, statement_rows
SELECT table_name, _source, count(*) AS row_count, max(_ingested_at) AS last_ingested_at,
       max(date) AS latest_date, quantile_disc(lag_days, 0.5) AS median_lag_days,
       count(*) FILTER (lag_days > 30) AS late_rows,
       max(_ingested_at) + INTERVAL 45 DAY < max(max(_ingested_at)) OVER (PARTITION BY table_name)
           AS stale
FROM (SELECT *, CAST(_ingested_at AS DATE) - date AS lag_days FROM typed)
JOIN statements USING (table_name)
GROUP BY table_name, _source
