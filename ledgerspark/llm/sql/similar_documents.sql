-- Each document's shingles and links at 80% Jaccard similarity, and the lowest id that they reach.
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 3, 2)),
               lambda start: array_to_string(words[start:start + 4], ' '))) AS shingle
    FROM (
        SELECT doc_id, regexp_extract_all(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^ \t-\r]+') AS words
        FROM documents
    )
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized AS a JOIN sized AS b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached (doc_id, start) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, start FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
       min(start) AS component_id,
       (SELECT count(*) FROM links WHERE doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
