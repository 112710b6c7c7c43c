-- Every landed record, with its origin and its fields as unchanged text.
-- uses: response_pages, landed_records
SELECT table_name, _source, request_year, page_number, position, record_date,
       record ->> 'record_fiscal_year' AS record_fiscal_year, stmt_fiscal_year,
       record ->> 'agency_nm' AS agency_nm, record ->> 'account_desc' AS account_desc,
       record ->> 'line_item_desc' AS line_item_desc, amount_text, field_count
FROM bronze
WHERE table_name IN ('revenues', 'outlays', 'cash_balance')
