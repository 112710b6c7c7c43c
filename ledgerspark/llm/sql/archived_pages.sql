-- Each page's payload, and the page that it revisits if a lower one has the same.
WITH payloads AS (
    SELECT page_id, coalesce(url, 'about:blank') AS target_uri, coalesce(html, '') AS payload,
           CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits,
           min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda digit: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + CAST('0b' || substring(bits, 5 * digit + 1, 5) AS INTEGER)]), '') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to, target_uri
FROM payloads
