SELECT w.site_name, w.time, solar_rad, count(r.time) AS readings, avg(pv_power) AS mean_pv_w
FROM (SELECT site_name, time, max(solar_rad) AS solar_rad FROM weather_readings GROUP BY ALL) w
LEFT JOIN {{local_readings}} r
    ON r.site_name = w.site_name AND r.time >= w.time AND r.time < w.time + INTERVAL 900 SECOND
GROUP BY ALL
