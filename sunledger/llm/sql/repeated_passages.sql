WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS id, doc_id, encode(coalesce(text, '')) AS content FROM documents
), places AS (
    SELECT id, doc_id, place, content[place : place + 49] AS ahead
    FROM (SELECT *, unnest(range(1, octet_length(content) + 1)) AS place FROM texts)
), judged AS (
    SELECT id, place, hex(ahead[1:1]) AS byte,
        octet_length(ahead) = 50 AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY ahead) AS repeated
    FROM places
), covered AS (
    SELECT id, place, byte, bool_or(repeated) OVER (along ROWS 49 PRECEDING) AS removed,
        bool_or(repeated) OVER (along ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM judged WINDOW along AS (PARTITION BY id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN covered USING (id)
GROUP BY id, doc_id
