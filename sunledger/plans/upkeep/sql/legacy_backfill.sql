SELECT time, 'Quillfield Works' AS site_name, 'deye' AS source_type, * EXCLUDE (time)
FROM (SELECT DISTINCT ON (time, inverter_name) * FROM legacy_readings ORDER BY ALL DESC) l
WHERE NOT EXISTS (
    FROM solar_readings s
    WHERE s.time = l.time AND s.site_name = 'Quillfield Works' AND s.inverter_name = l.inverter_name
)
