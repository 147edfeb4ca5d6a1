SELECT DISTINCT ON (site_name, inverter_name) * FROM solar_readings ORDER BY ALL DESC
