-- Per month and delay in months, the entries that arrived and all that were known by then.
-- uses: bronze_tables, statement_rows
SELECT *, sum(amount) OVER so_far AS known_amount,
       sum(entry_count) OVER so_far / sum(entry_count) OVER whole_month AS known_entry_share
FROM (
    SELECT table_name, period_start_date,
           CAST(date_diff('month', date, CAST(_ingested_at AS DATE)) AS INTEGER) AS months_later,
           count(*) AS entry_count, sum(amount) AS amount
    FROM entries WHERE table_name IN ('revenues', 'outlays')
    GROUP BY ALL
)
WINDOW whole_month AS (PARTITION BY table_name, period_start_date),
       so_far AS (PARTITION BY table_name, period_start_date ORDER BY months_later)
