-- Each agency's first valid row, and the number of its other valid rows.
-- uses: bronze_tables, statement_rows
SELECT category AS agency_name, date, fiscal_year, amount AS net_cost, arrival_seq, _ingested_at,
       _source, count(*) OVER (PARTITION BY category) - 1 AS duplicate_drops
FROM valid WHERE table_name = 'revenues'
QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY category)
