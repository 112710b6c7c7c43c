-- Net cost up to 7 October 2024, as known at 09:00 UTC that day and as known now.
-- uses: bronze_tables, statement_rows
WITH dated AS (SELECT * FROM valid WHERE table_name = 'revenues' AND date <= DATE '2024-10-07'),
both_views AS (
    SELECT *
    FROM (SELECT *, false AS known FROM dated
          UNION ALL
          SELECT *, true FROM dated WHERE _ingested_at <= TIMESTAMP '2024-10-07 09:00:00')
    QUALIFY row_number() OVER (
        PARTITION BY known, date, fiscal_year, category, line ORDER BY arrival_seq) = 1
)
SELECT fiscal_year, category AS agency_name,
       count(*) FILTER (known) AS known_count, sum(if(known, amount, 0)) AS known_total,
       count(*) FILTER (NOT known) AS final_count, sum(if(known, 0, amount)) AS final_total,
       sum(if(known, -amount, amount)) AS late_amount
FROM both_views
GROUP BY ALL
