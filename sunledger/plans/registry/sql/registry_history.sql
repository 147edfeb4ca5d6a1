WITH moments AS (
    SELECT *, [entry.inverter_sn FOR entry IN inverters] AS serials
    FROM {{registry_steps}}
    QUALIFY step = max(step) OVER (PARTITION BY site_name, changed_at)
), changed AS (
    SELECT * FROM moments
    QUALIFY lag((enabled, latitude, longitude, serials)) OVER (PARTITION BY site_name ORDER BY step)
        IS DISTINCT FROM (enabled, latitude, longitude, serials)
)
SELECT site_name, (row_number() OVER site)::INT AS version, changed_at AS valid_from,
       lead(changed_at) OVER site AS valid_to, enabled, latitude, longitude, serials
FROM changed
WINDOW site AS (PARTITION BY site_name ORDER BY step)
