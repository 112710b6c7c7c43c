-- The records of every page's answer.
-- uses: response_pages
SELECT source_name, endpoint, request_year, page_number, position, page_id, fetched_at,
       record ->> 'record_date' AS record_date,
       record ->> 'stmt_fiscal_year' AS stmt_fiscal_year, field_count
FROM answer_records
