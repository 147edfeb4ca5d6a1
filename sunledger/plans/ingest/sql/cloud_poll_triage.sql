WITH calls AS (
    SELECT poll_id, responses, unnest(['flow', 'input', 'battery', 'grid', 'load']) AS name, unnest(range(5)) AS turn
    FROM (SELECT DISTINCT * FROM cloud_polls)
), answers AS (
    SELECT poll_id, name, turn, [r FOR r IN responses IF r.endpoint = name][1] AS r FROM calls
), checked AS (
    SELECT *,
           CASE WHEN r.status < 400 AND json_valid(r.body) THEN r.body END AS document,
           CASE WHEN r IS NULL OR r.status = 404 THEN NULL WHEN (r.status < 400) IS NOT TRUE THEN 'http_error'
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json' END AS fault,
           coalesce(json_type(document, '$.data'), 'NULL') = 'NULL' AS is_null
    FROM answers
)
SELECT poll_id, coalesce(arg_min(fault, turn), 'ok') AS outcome,
       arg_min(name, turn) FILTER (fault IS NOT NULL) AS failed_endpoint,
       CASE WHEN outcome = 'ok' THEN coalesce(list(name ORDER BY turn) FILTER (is_null), []) END AS null_payloads,
       NOT list_contains(null_payloads, 'flow') AS poll_success
FROM checked
GROUP BY poll_id
