-- Shared: the records that land for request years 2021 to 2025, and `bronze` made from them.
landed_endpoints AS (
    SELECT endpoint FROM extracts
    WHERE request_year BETWEEN 2021 AND 2025
    GROUP BY endpoint
    HAVING bool_and(complete) AND sum(record_count) > 0
),
bronze AS (
    SELECT *, endpoint AS table_name, source_name AS _source, NULL AS _ingested_at,
           row_number() OVER (ORDER BY request_year, source_name, page_number, position)
               AS arrival_seq,
           record ->> 'record_date' AS record_date,
           record ->> 'stmt_fiscal_year' AS stmt_fiscal_year,
           record ->> if(endpoint = 'revenues', 'agency_nm', 'account_desc') AS category_text,
           record ->> if(endpoint = 'revenues', 'src_line_nbr', 'line_item_desc') AS line_text,
           record ->> CASE endpoint WHEN 'revenues' THEN 'net_cost_bil_amt'
                                    WHEN 'outlays' THEN 'consolidated_bil_amt'
                                    ELSE 'position_bil_amt' END AS amount_text
    FROM answer_records
    WHERE request_year BETWEEN 2021 AND 2025
      AND page_id IN (SELECT page_id FROM received)
      AND endpoint IN (SELECT endpoint FROM landed_endpoints)
)
