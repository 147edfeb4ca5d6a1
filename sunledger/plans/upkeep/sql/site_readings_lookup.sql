SELECT *
FROM solar_readings
WHERE lower(site_name) = 'quillfield works' AND time > (SELECT max(time) FROM solar_readings) - INTERVAL 336 HOURS
