WITH used AS (
    SELECT site_name, coalesce(description, 'Code ' || weather_code, 'Unknown') AS description, pv_w, solar_rad,
           avg(pv_w) OVER (PARTITION BY site_name) AS site_mean
    FROM {{readings_with_weather}} LEFT JOIN weather_codes USING (weather_code)
    WHERE time <= weather_time + INTERVAL 1 HOUR AND solar_rad > 0 AND pv_w IS NOT NULL
)
SELECT site_name, description, count(*) AS readings, avg(pv_w) AS mean_pv_w, avg(solar_rad) AS mean_rad,
       avg(pv_w) / nullif(max(site_mean), 0) AS relative_yield
FROM used
GROUP BY ALL
