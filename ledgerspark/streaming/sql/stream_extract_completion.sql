-- When each extract started, and when it became complete.
-- uses: response_pages
SELECT source_name, endpoint, request_year, expected_pages, received_pages,
       min(fetched_at) AS started_at, if(complete, last_page_at, NULL) AS completed_at
FROM extracts JOIN verdicts USING (source_name, endpoint, request_year)
GROUP BY ALL
