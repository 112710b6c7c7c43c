-- The runs of months without a valid row between two reported months.
-- uses: bronze_tables, statement_rows
WITH between_reports AS (
    SELECT category AS agency_name,
           CAST(period_start_date + INTERVAL 1 MONTH AS DATE) AS gap_start,
           CAST(lead(period_start_date) OVER (PARTITION BY category ORDER BY period_start_date)
                - INTERVAL 1 MONTH AS DATE) AS gap_end
    FROM (SELECT DISTINCT category, period_start_date FROM valid WHERE table_name = 'revenues')
)
SELECT agency_name, gap_start, gap_end,
       CAST(date_diff('month', gap_start, gap_end) + 1 AS INTEGER) AS months_missing,
       count(arrival_seq) AS rejected_rows
FROM between_reports
LEFT JOIN (SELECT * FROM typed WHERE table_name = 'revenues')
    ON category = agency_name AND period_start_date BETWEEN gap_start AND gap_end
WHERE gap_start <= gap_end
GROUP BY ALL
