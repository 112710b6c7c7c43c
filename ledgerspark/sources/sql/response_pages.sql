-- Shared: each response's verdict, each page's answer, and each extract's expected pages.
bodies AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
           CASE WHEN json_valid(response_body) THEN response_body END AS body
    FROM api_pages
),
verdicts AS (
    SELECT *,
           json_extract(body, '$.data[*]') AS records,
           json_extract_string(body, '$.meta."total-pages"') AS pages_text,
           CASE WHEN http_status IS NULL THEN 'no_response'
                WHEN http_status != 200 THEN 'http_error'
                WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN json_type(body, '$.data') IS DISTINCT FROM 'ARRAY'
                     OR NOT list_has_all(['OBJECT'], json_type(body, '$.data[*]'))
                     THEN 'no_data'
                WHEN NOT coalesce(regexp_full_match(pages_text, '\d+(\.0+)?'), false)
                     THEN 'no_page_count'
                ELSE 'good' END AS verdict,
           CASE WHEN verdict = 'good' THEN len(records) END AS record_count,
           CASE WHEN verdict = 'good' THEN try_cast(pages_text AS BIGINT) END AS total_pages
    FROM bodies
),
answers AS (
    SELECT * FROM verdicts
    WHERE verdict = 'good'
    QUALIFY row_number() OVER (
        PARTITION BY source_name, endpoint, request_year, page_number ORDER BY page_id) = 1
),
announced AS (
    SELECT source_name, endpoint, request_year, total_pages AS stated_pages,
           greatest(coalesce(total_pages, 1), 1) AS expected_pages
    FROM (SELECT DISTINCT source_name, endpoint, request_year FROM verdicts)
    LEFT JOIN (SELECT * FROM answers WHERE page_number = 1)
        USING (source_name, endpoint, request_year)
),
received AS (
    SELECT * FROM answers JOIN announced USING (source_name, endpoint, request_year)
    WHERE page_number BETWEEN 1 AND expected_pages
),
extracts AS (
    SELECT source_name, endpoint, request_year, announced.expected_pages,
           count(page_id) AS received_pages,
           count(page_id) = announced.expected_pages AS complete,
           CAST(coalesce(sum(record_count), 0) AS BIGINT) AS record_count,
           max(fetched_at) AS last_page_at
    FROM announced LEFT JOIN received USING (source_name, endpoint, request_year)
    GROUP BY source_name, endpoint, request_year, announced.expected_pages
),
answer_records AS (
    SELECT *,
           len(list_filter(json_type(record, '$.*'), lambda kind: kind != 'NULL'))::INTEGER
               AS field_count
    FROM (
        SELECT source_name, endpoint, request_year, page_number, page_id, fetched_at,
               CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS position,
               unnest(records) AS record
        FROM answers
    )
)
