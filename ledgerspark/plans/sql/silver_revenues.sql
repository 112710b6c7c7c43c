-- Each agency's first valid row.
-- uses: bronze_tables, statement_rows
SELECT _ingested_at, _source, date, fiscal_year, category AS agency_name, amount AS net_cost
FROM silver WHERE table_name = 'revenues'
