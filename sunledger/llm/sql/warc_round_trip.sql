WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY payload) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
), digested AS (
    SELECT *, [('0b' || bits[5 * n + 1 : 5 * n + 5])::INT FOR n IN range(32)] AS digits FROM payloads
)
SELECT page_id, payload_bytes,
    array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', d + 1, 1) FOR d IN digits], '') AS payload_digest,
    if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
    if(page_id IS DISTINCT FROM original, original, NULL) AS refers_to
FROM digested
