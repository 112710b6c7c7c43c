-- Agency names grouped by chains of single edits. Two names are one edit apart exactly if they are
-- equal before and after one character or gap.
-- uses: bronze_tables, statement_rows
WITH RECURSIVE names AS (
    SELECT category AS agency_name, count(*) AS row_count, sum(amount) AS total,
           regexp_replace(
               translate(category, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[ \t\r\n]+', ' ', 'g') AS folded
    FROM valid WHERE table_name = 'revenues'
    GROUP BY category
),
cuts AS (
    SELECT agency_name, substring(folded, 1, cut) AS head,
           unnest([substring(folded, cut + 1), substring(folded, cut + 2)]) AS tail
    FROM (SELECT *, unnest(range(length(folded) + 1)) AS cut FROM names)
),
links AS (
    SELECT DISTINCT a.agency_name AS near, b.agency_name AS far
    FROM cuts AS a JOIN cuts AS b USING (head, tail)
),
reached (origin, near) AS (
    SELECT agency_name, agency_name FROM names
    UNION
    SELECT origin, far FROM reached JOIN links USING (near)
)
SELECT own.agency_name, own.row_count,
       first(peer.agency_name ORDER BY peer.row_count DESC, peer.agency_name) AS canonical_name,
       count(*) AS cluster_size, sum(peer.total) AS cluster_total
FROM reached
JOIN names AS own ON own.agency_name = origin
JOIN names AS peer ON peer.agency_name = near
GROUP BY ALL
