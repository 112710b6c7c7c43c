-- Per extract, its attempts and its missing and stray pages.
-- uses: response_pages
WITH unbroken AS (
    SELECT source_name, endpoint, request_year, count(*) FILTER (page_number = place) AS first_pages
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY source_name, endpoint, request_year ORDER BY page_number) AS place
        FROM received
    )
    GROUP BY ALL
)
SELECT source_name, endpoint, request_year,
       count(*) AS responses,
       count(*) FILTER (verdict != 'good') AS bad_responses,
       expected_pages,
       expected_pages - received_pages AS missing_pages,
       if(complete, NULL, coalesce(first_pages, 0) + 1) AS first_missing_page,
       count(DISTINCT page_number) FILTER (page_number NOT BETWEEN 1 AND expected_pages)
           AS stray_pages,
       extracts.record_count, complete
FROM extracts
JOIN verdicts USING (source_name, endpoint, request_year)
LEFT JOIN unbroken USING (source_name, endpoint, request_year)
GROUP BY ALL
