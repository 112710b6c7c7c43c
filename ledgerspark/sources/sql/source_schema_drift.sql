-- Per endpoint, year and field, the records that have it, and its change since the year before.
-- uses: response_pages
WITH years AS (
    SELECT endpoint, request_year, count(*) AS record_count FROM answer_records GROUP BY ALL
),
cells AS (
    SELECT endpoint, request_year, unnest(json_keys(record)) AS field_name,
           unnest(json_type(record, '$.*')) AS kind
    FROM answer_records
),
counted AS (
    SELECT endpoint, request_year, field_name, record_count,
           count(kind) AS present_count, count(*) FILTER (kind != 'NULL') AS filled_count
    FROM years
    JOIN (SELECT DISTINCT endpoint, field_name FROM cells) USING (endpoint)
    LEFT JOIN cells USING (endpoint, request_year, field_name)
    GROUP BY ALL
)
SELECT *,
       CASE sign(present_count) - lag(sign(present_count)) OVER (
                PARTITION BY endpoint, field_name ORDER BY request_year)
           WHEN 1 THEN 'added' WHEN -1 THEN 'removed' ELSE 'same' END AS change
FROM counted
