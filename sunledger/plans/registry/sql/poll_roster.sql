WITH entries AS (
    SELECT *, unnest(inverters) AS entry, generate_subscripts(inverters, 1) - 1 AS slot FROM sites
), tasks AS (
    SELECT 1 AS phase, 'modbus' AS task, source_type, site_name, slot, entry.name AS inverter_name, entry.inverter_sn,
           entry.dongle_serial
    FROM entries
    WHERE enabled AND source_type = 'deye' AND entry.inverter_sn NOT LIKE 'CONFIRM%'
    UNION ALL BY NAME
    SELECT 2 AS phase, 'cloud' AS task, source_type, site_name, 0 AS slot
    FROM sites
    WHERE enabled AND source_type = 'sunsynk'
    UNION ALL BY NAME
    SELECT 3 AS phase, 'weather' AS task, source_type, site_name, 0 AS slot, latitude, longitude
    FROM sites
    WHERE enabled AND latitude + longitude IS NOT NULL
)
SELECT task, site_name, slot::INT AS slot, inverter_name, inverter_sn, dongle_serial, latitude, longitude,
       row_number() OVER (ORDER BY phase, source_type, site_name, slot) AS turn
FROM tasks
