WITH points AS (
    SELECT site_name, inverter_name, time, max(battery_soc) AS soc
    FROM solar_readings
    WHERE battery_soc IS NOT NULL
    GROUP BY ALL
), until_green AS (
    SELECT *, min(time) FILTER (soc > 60) OVER (PARTITION BY site_name, inverter_name ORDER BY time DESC) AS closed_at
    FROM points
), alerting AS (
    SELECT * FROM until_green
    WHERE soc <= 60
    QUALIFY min(soc) OVER (PARTITION BY site_name, inverter_name, closed_at ORDER BY time) <= 25
)
SELECT site_name, inverter_name, min(time) AS opened_at, closed_at, min(soc) AS lowest_soc, count(*) AS points
FROM alerting
GROUP BY ALL
