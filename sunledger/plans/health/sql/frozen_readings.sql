WITH points AS (
    SELECT site_name, inverter_name, time, max([battery_voltage, grid_voltage, load_power]) AS v
    FROM solar_readings
    WHERE abs(battery_voltage) + abs(grid_voltage) + abs(load_power) > 0
    GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY site_name, inverter_name ORDER BY time)
              - row_number() OVER (PARTITION BY site_name, inverter_name, v ORDER BY time) AS island
    FROM points
)
SELECT site_name, inverter_name, min(time) AS started_at, max(time) AS ended_at, count(*) AS points,
       v[1]::DECIMAL(7, 2) AS battery_voltage, v[2]::DECIMAL(7, 2) AS grid_voltage, v[3] AS load_power
FROM islands
GROUP BY site_name, inverter_name, v, island
HAVING count(*) >= 4
