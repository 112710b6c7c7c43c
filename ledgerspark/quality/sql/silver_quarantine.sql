-- The Bronze rows that are not in Silver, and why.
-- uses: bronze_tables, statement_rows
SELECT table_name, arrival_seq, 'missing_value' AS reason,
       concat_ws(',', if(table_name = 'revenues' AND date IS NULL, 'date', NULL),
                      if(table_name = 'revenues' AND fiscal_year IS NULL, 'fiscal_year', NULL),
                      if(category IS NULL, 'category', NULL),
                      if(amount IS NULL, 'amount', NULL)) AS missing_columns,
       NULL AS kept_seq
FROM typed JOIN statements USING (table_name)
WHERE NOT is_valid
UNION ALL
SELECT table_name, arrival_seq,
       if(min(arrival_seq) OVER (PARTITION BY table_name, date, fiscal_year, category, line)
          < arrival_seq, 'repeat', 'short_key'),
       NULL,
       min(arrival_seq) OVER (PARTITION BY table_name, short_key) AS kept_seq
FROM valid JOIN statements USING (table_name)
QUALIFY kept_seq != arrival_seq
