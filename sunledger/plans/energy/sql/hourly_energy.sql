WITH points AS (
    SELECT site_name, inverter_name, time, max(daily_load_energy) AS kwh,
           lag(max(daily_load_energy)) OVER (PARTITION BY site_name, inverter_name ORDER BY time) AS earlier
    FROM solar_readings
    WHERE daily_load_energy > 0 AND daily_load_energy < 200
    GROUP BY site_name, inverter_name, time
)
SELECT site_name, inverter_name, to_timestamp(epoch_us(time) // 3600000000 * 3600) AS hour_start,
       sum(if(kwh < earlier, kwh, kwh - earlier))::DECIMAL(19, 2) AS load_kwh,
       count(*) AS steps, count(*) FILTER (kwh < earlier) AS restarts
FROM points
WHERE earlier IS NOT NULL
GROUP BY ALL
