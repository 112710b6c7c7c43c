-- Each account's five largest line items per fiscal year, and the rest as one row.
-- uses: bronze_tables, statement_rows
SELECT fiscal_year, category AS account, CAST(least(place, 6) AS INTEGER) AS rank,
       if(place <= 5, line, NULL) AS line_item, sum(total) AS amount, count(*) AS item_count
FROM (
    SELECT fiscal_year, category, line, sum(amount) AS total,
           row_number() OVER (PARTITION BY fiscal_year, category
                              ORDER BY abs(sum(amount)) DESC, line NULLS LAST) AS place
    FROM outlay_entries GROUP BY fiscal_year, category, line
)
GROUP BY ALL
