SELECT * FROM {{stream_minute_series}} WHERE time + INTERVAL 11 MINUTE <= (SELECT max(time) FROM solar_readings)
