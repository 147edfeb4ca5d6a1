-- The nights on which the reserve risk is tested.
SELECT site_name, (local_time - INTERVAL 16 HOUR)::DATE AS night_of,
       avg(battery_soc) FILTER (hour(local_time) IN (16, 17)) AS evening_soc,
       bool_or(battery_soc <= 25) FILTER (hour(local_time) NOT BETWEEN 6 AND 17) AS ran_low
FROM {{local_readings}}
WHERE today - night_of BETWEEN 1 AND 4
GROUP BY ALL
HAVING evening_soc IS NOT NULL AND ran_low IS NOT NULL
