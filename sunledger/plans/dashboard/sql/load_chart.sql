SELECT site_name, inverter_name, minute AS time, avg(load_power) AS load_w,
       sum(avg(load_power)) OVER (PARTITION BY site_name, minute) AS combined_w
FROM {{local_readings}}
WHERE local_day = today
GROUP BY site_name, inverter_name, minute
