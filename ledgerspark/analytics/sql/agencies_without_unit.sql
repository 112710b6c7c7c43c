-- The yearly net cost of the agencies that no unit is named after.
-- uses: bronze_tables, statement_rows, unit_ancestors
SELECT category AS agency_name, fiscal_year, count(*) AS entry_count, sum(amount) AS amount,
       max(date) AS last_date
FROM revenue_entries
WHERE NOT EXISTS (SELECT 1 FROM units WHERE units.agency_name = category)
GROUP BY ALL
