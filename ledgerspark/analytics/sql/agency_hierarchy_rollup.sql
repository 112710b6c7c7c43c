-- Each unit's own yearly net cost, and that of its subtree.
-- uses: bronze_tables, statement_rows, unit_ancestors
SELECT above AS unit_id, fiscal_year, sum(if(below = above, amount, 0)) AS own_amount,
       sum(amount) AS total_amount, count(DISTINCT below) AS reporting_units
FROM revenue_entries
JOIN (SELECT agency_name AS category, min(unit_id) AS below FROM units GROUP BY ALL)
    USING (category)
JOIN ancestors USING (below)
GROUP BY ALL
