-- Each line item's first valid row.
-- uses: bronze_tables, statement_rows
SELECT _ingested_at, _source, date, category AS account, line AS line_item,
       amount AS position_amt, fiscal_year
FROM silver WHERE table_name = 'cash_balance'
