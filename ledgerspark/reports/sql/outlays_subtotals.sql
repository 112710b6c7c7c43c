-- Outlays at five levels, from line item to grand total.
-- uses: bronze_tables, statement_rows
SELECT CAST(4 - grouping(fiscal_year) - grouping(fiscal_quarter) - grouping(category)
              - grouping(line) AS INTEGER) AS level,
       fiscal_year, fiscal_quarter, category AS account, line AS line_item,
       sum(amount) AS amount, count(*) AS entry_count
FROM outlay_entries
GROUP BY ROLLUP (fiscal_year, fiscal_quarter, category, line)
HAVING count(*) > 0
