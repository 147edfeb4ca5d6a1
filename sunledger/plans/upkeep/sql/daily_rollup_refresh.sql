SELECT site_name, inverter_name, (time AT TIME ZONE 'Africa/Johannesburg')::DATE AS local_day,
       count(DISTINCT time) AS polls, min(time) AS first_time, max(time) AS last_time,
       last(daily_pv_energy ORDER BY time, daily_pv_energy) FILTER (daily_pv_energy > 0) AS pv_kwh,
       max(daily_grid_import) FILTER (daily_grid_import BETWEEN 0.01 AND 9000) AS grid_kwh,
       max(load_power) AS max_load_w
FROM (FROM solar_readings UNION ALL BY NAME SELECT 'Quillfield Works' AS site_name, * FROM legacy_readings)
GROUP BY ALL
