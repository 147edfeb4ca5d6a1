WITH listed AS (
    SELECT DISTINCT site_name, entry.inverter_sn, true AS is_listed
    FROM (SELECT site_name, unnest(inverters) AS entry FROM sites)
    WHERE entry.inverter_sn IS NOT NULL
), heard AS (
    SELECT site_name, inverter_sn, count(*) AS n, max(time) AS last_time FROM solar_readings GROUP BY ALL
)
SELECT site_name, inverter_sn,
       CASE WHEN id IS NULL THEN 'unknown_site' WHEN is_listed IS NULL THEN 'unlisted' WHEN NOT enabled THEN 'disabled'
            WHEN inverter_sn LIKE 'CONFIRM%' THEN 'unconfirmed' WHEN n IS NULL THEN 'never_seen'
            WHEN last_time <= (SELECT max(time) FROM solar_readings) - INTERVAL 10 MINUTE THEN 'silent'
            ELSE 'reporting' END AS status,
       coalesce(n, 0) AS readings, last_time
FROM (FROM listed FULL JOIN heard USING (site_name, inverter_sn)) LEFT JOIN sites USING (site_name)
