-- Each text without the lines that equal an earlier line or, from 10 characters, are one edit away.
WITH lines AS (
    SELECT *, (doc_id, number) AS place, regexp_matches(line, '[^ \t-\r]') AS is_filled
    FROM (
        SELECT doc_id, unnest(parts) AS line,
               CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
),
firsts AS (SELECT line, min(place) AS first FROM lines WHERE is_filled GROUP BY line),
ends AS (
    -- One edit leaves the first five or the last five of ten characters as they are.
    SELECT *, unnest([left(line, 5), right(line, 5)]) AS piece FROM firsts WHERE length(line) >= 10
),
near AS (
    SELECT later.line FROM ends AS later JOIN ends AS earlier USING (piece)
    WHERE CASE WHEN earlier.first < later.first
                    AND abs(length(earlier.line) - length(later.line)) <= 1
               THEN list_bool_or(list_transform(range(length(later.line) + 1), lambda kept:
                   left(earlier.line, kept) = left(later.line, kept) AND (
                       earlier.line[kept + 2:] IN (later.line[kept + 1:], later.line[kept + 2:])
                       OR earlier.line[kept + 1:] = later.line[kept + 2:]))) END
),
judged AS (
    SELECT *, is_filled AND (place != first OR line IN (FROM near)) AS is_removed
    FROM lines LEFT JOIN firsts USING (line)
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT is_removed),
                left(any_value(text), 0)) AS text,
       CAST(count(*) FILTER (is_removed) AS INTEGER) AS n_removed,
       coalesce(list(number ORDER BY number) FILTER (is_removed), []) AS removed_lines
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
