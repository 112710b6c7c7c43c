-- Both raw outlay extracts, with the fields of either.
SELECT extract_no, arrival_seq, record_date, record_fiscal_year, stmt_fiscal_year, account_desc,
       line_item_desc, consolidated_bil_amt, footnote_txt, fund_type_cd,
       make_timestamp(epoch_us(_ingested_at)) AS _ingested_at, _source
FROM (
    SELECT 1 AS extract_no, * FROM bronze_outlays
    UNION ALL BY NAME
    SELECT 2 AS extract_no, * FROM bronze_outlays_next
)
