-- The pages whose latest good response has other records than their answer.
-- uses: response_pages
WITH contents AS (
    SELECT *, list_transform(records, lambda r: list_sort(list_filter(
                  list_zip(json_keys(r), json_extract_string(r, '$.*')),
                  lambda pair: pair[2] IS NOT NULL))) AS content
    FROM verdicts WHERE verdict = 'good'
)
SELECT source_name, endpoint, request_year, page_number,
       min(page_id) AS landed_page_id, max(page_id) AS latest_page_id,
       arg_max(fetched_at, page_id) AS refetched_at,
       arg_min(record_count, page_id) AS landed_records,
       arg_max(record_count, page_id) AS latest_records
FROM contents
GROUP BY ALL
HAVING arg_min(content, page_id) != arg_max(content, page_id)
