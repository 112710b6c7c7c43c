-- Shared: the rows of all five Bronze tables in one shape. Load times are in UTC.
bronze AS (
    SELECT * REPLACE (make_timestamp(epoch_us(_ingested_at)) AS _ingested_at)
    FROM (
        SELECT 'revenues' AS table_name, arrival_seq, _ingested_at, _source, record_date,
               stmt_fiscal_year, agency_nm AS category_text, src_line_nbr AS line_text,
               net_cost_bil_amt AS amount_text
        FROM bronze_revenues
        UNION ALL
        SELECT 'outlays', arrival_seq, _ingested_at, _source, record_date,
               stmt_fiscal_year, account_desc, line_item_desc, consolidated_bil_amt
        FROM bronze_outlays
        UNION ALL
        SELECT 'cash_balance', arrival_seq, _ingested_at, _source, record_date,
               stmt_fiscal_year, account_desc, line_item_desc, position_bil_amt
        FROM bronze_cash_balance
        UNION ALL
        SELECT 'outlays_next', arrival_seq, _ingested_at, _source, record_date,
               stmt_fiscal_year, account_desc, line_item_desc, consolidated_bil_amt
        FROM bronze_outlays_next
        UNION ALL
        SELECT 'outlays_third', arrival_seq, _ingested_at, _source, record_date,
               stmt_fiscal_year, account_desc, line_item_desc, consolidated_bil_amt
        FROM bronze_outlays_third
    )
)
