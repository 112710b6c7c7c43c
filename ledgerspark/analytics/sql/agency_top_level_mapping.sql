-- Each unit's top-level agency, or how its chain is broken.
-- uses: unit_ancestors
WITH chains AS (
    SELECT below, count(*) - 1 AS steps, max(unit_id) FILTER (parent_unit_id IS NULL) AS top_id,
           bool_or(parent_unit_id NOT IN (SELECT unit_id FROM units)) AS broken
    FROM ancestors JOIN units ON unit_id = above
    GROUP BY below
)
SELECT own.unit_id, own.agency_name,
       CASE WHEN top_id IS NOT NULL THEN 'ok' WHEN broken THEN 'orphan' ELSE 'cycle' END AS status,
       top_id AS top_unit_id, top.agency_name AS top_agency_name,
       CAST(if(top_id IS NULL, NULL, steps) AS INTEGER) AS depth
FROM chains JOIN units AS own ON own.unit_id = below LEFT JOIN units AS top ON top.unit_id = top_id
