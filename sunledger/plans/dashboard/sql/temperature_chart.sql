SELECT site_name, inverter_name, minute AS time,
       avg(inverter_temp) FILTER (inverter_temp < 100) AS inv_temp,
       avg(dc_temp) FILTER (dc_temp < 100) AS dc_temp,
       avg(battery_temp) FILTER (battery_temp > 0) AS batt_temp
FROM {{local_readings}}
WHERE local_day = today
GROUP BY ALL
