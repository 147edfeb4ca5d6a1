SELECT site_name, inverter_name, local_day, list(m ORDER BY m) AS minutes,
       list(pv ORDER BY m) AS pv_w, list(load ORDER BY m) AS load_w
FROM (
    SELECT site_name, inverter_name, local_day, (hour(local_time) * 60 + minute(local_time))::INT AS m,
           round(coalesce(avg(pv_power), 0)::DECIMAL(18, 8))::INT AS pv,
           round(coalesce(avg(load_power), 0)::DECIMAL(18, 8))::INT AS load
    FROM {{local_readings}}
    GROUP BY ALL
)
GROUP BY ALL
