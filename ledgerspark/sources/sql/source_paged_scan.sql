-- The expected revenue pages of the complete extracts for 2023 and 2024.
-- uses: response_pages
SELECT source_name, request_year, page_number, page_id, stated_pages AS total_pages, record_count,
       CAST(sum(record_count) OVER (ORDER BY request_year, source_name, page_number)
            - record_count AS BIGINT) AS records_before
FROM received
SEMI JOIN (SELECT * FROM extracts WHERE complete) USING (source_name, endpoint, request_year)
WHERE endpoint = 'revenues' AND request_year IN (2023, 2024)
