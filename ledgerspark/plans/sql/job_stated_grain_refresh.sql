-- Both facts at the stated grain; none unless all endpoints land and the gate passes.
-- uses: response_pages, landed_records, statement_rows, stated_grain_facts
SELECT * FROM stated_facts
WHERE (SELECT count(DISTINCT table_name) FROM bronze JOIN statements USING (table_name)) = 3
  AND NOT EXISTS (SELECT 1 FROM entries WHERE fiscal_year NOT BETWEEN 2020 AND 2030)
