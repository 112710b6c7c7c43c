-- Both facts of a refresh from API pages; none unless all endpoints land and the gate passes.
-- uses: response_pages, landed_records, statement_rows, star_models
SELECT * FROM facts
WHERE (SELECT count(DISTINCT table_name) FROM bronze JOIN statements USING (table_name)) = 3
  AND NOT EXISTS (SELECT 1 FROM silver WHERE fiscal_year NOT BETWEEN 2020 AND 2030)
