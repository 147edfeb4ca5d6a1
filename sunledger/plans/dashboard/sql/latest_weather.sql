SELECT site_name, time AS last_updated, w.* EXCLUDE (site_name, time),
       CASE WHEN w.weather_code IS NULL THEN '❓' ELSE coalesce(c.emoji, '🌡️') END AS emoji,
       coalesce(c.description, 'Code ' || w.weather_code, 'Unknown') AS description
FROM weather_readings w LEFT JOIN weather_codes c ON c.weather_code = w.weather_code
QUALIFY row_number() OVER (
    PARTITION BY site_name
    ORDER BY time DESC, temp_c DESC, feels_like_c DESC, cloud_cover DESC, precipitation DESC, wind_speed DESC,
             wind_direction DESC, humidity DESC, w.weather_code DESC, uv_index DESC, sunrise DESC, sunset DESC,
             solar_rad DESC, is_day DESC
) = 1
