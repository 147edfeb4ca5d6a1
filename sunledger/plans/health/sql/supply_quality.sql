WITH minutes AS (
    SELECT site_name, local_day, minute, round(avg(grid_voltage), 7) AS volts,
           round(avg(grid_frequency) FILTER (grid_frequency <> 0), 7) AS hertz
    FROM {{local_readings}}
    WHERE grid_voltage > 100
    GROUP BY ALL
)
SELECT site_name, local_day, count(*) AS minutes, min(volts) AS lowest_v, max(volts) AS highest_v,
       count(*) FILTER (volts < 207) AS low_voltage_minutes, count(*) FILTER (volts > 253) AS high_voltage_minutes,
       count(*) FILTER (abs(hertz - 50) > 0.5) AS off_frequency_minutes
FROM minutes
GROUP BY ALL
