SELECT site_name, time, min(sunrise) AS sunrise,
       min(epoch_us(sunrise) - epoch_us(time)) // 3600000000 AS hours_left,
       (min(epoch_us(sunrise) - epoch_us(time)) // 60000000 % 60)::INT AS minutes_left
FROM weather_readings
WHERE is_day IS NOT TRUE AND sunrise > time
GROUP BY site_name, time
