-- A profile of every raw field of the three Bronze tables.
WITH cells AS (
    SELECT 'revenues' AS table_name, field_name, cell, arrival_seq
    FROM (SELECT b.* FROM (SELECT 1) LEFT JOIN bronze_revenues AS b ON true)
    UNPIVOT INCLUDE NULLS (
        cell FOR field_name IN (COLUMNS(* EXCLUDE (arrival_seq, _ingested_at, _source))))
    UNION ALL
    SELECT 'outlays', field_name, cell, arrival_seq
    FROM (SELECT b.* FROM (SELECT 1) LEFT JOIN bronze_outlays AS b ON true)
    UNPIVOT INCLUDE NULLS (
        cell FOR field_name IN (COLUMNS(* EXCLUDE (arrival_seq, _ingested_at, _source))))
    UNION ALL
    SELECT 'cash_balance', field_name, cell, arrival_seq
    FROM (SELECT b.* FROM (SELECT 1) LEFT JOIN bronze_cash_balance AS b ON true)
    UNPIVOT INCLUDE NULLS (
        cell FOR field_name IN (COLUMNS(* EXCLUDE (arrival_seq, _ingested_at, _source))))
)
SELECT table_name, field_name,
       CAST(sum(copies) AS BIGINT) AS row_count,
       CAST(sum(if(cell IS NULL, copies, 0)) AS BIGINT) AS null_count,
       CAST(sum(if(regexp_full_match(cell, '[\t-\r\x1c-\x1f\x85\p{Z}]*'), copies, 0)) AS BIGINT)
           AS blank_count,
       count(cell) AS distinct_count,
       max(length(cell)) AS max_length,
       first(cell ORDER BY copies DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(copies) FILTER (cell IS NOT NULL), 0) AS top_count
FROM (SELECT table_name, field_name, cell, count(arrival_seq) AS copies FROM cells GROUP BY ALL)
GROUP BY ALL
