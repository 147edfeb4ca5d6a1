WITH observations AS (
    SELECT * FROM weather_readings
    QUALIFY row_number() OVER (
        PARTITION BY site_name, time ORDER BY temp_c DESC, cloud_cover DESC, weather_code DESC, solar_rad DESC
    ) = 1
)
SELECT r.time, r.site_name, inverter_name, (pv1_power + coalesce(pv2_power, 0))::DECIMAL(10, 2) AS pv_w,
       w.time AS weather_time, temp_c, cloud_cover, weather_code, solar_rad
FROM solar_readings r ASOF LEFT JOIN observations w ON r.site_name = w.site_name AND r.time >= w.time
