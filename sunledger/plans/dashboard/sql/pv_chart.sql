SELECT site_name, inverter_name, minute AS time, avg(pv_power) AS pv_w,
       sum(avg(pv_power)) OVER (PARTITION BY site_name, minute) AS combined_w
FROM {{local_readings}}
WHERE local_day = today
GROUP BY site_name, inverter_name, minute
