-- Each response's verdict.
-- uses: response_pages
SELECT page_id, verdict, record_count, total_pages, length(response_body) AS body_length
FROM verdicts
