WITH minutes AS (
    SELECT site_name, minute, max(grid_voltage) <= 100 AS is_down, min(battery_soc) AS soc
    FROM {{local_readings}}
    WHERE grid_voltage IS NOT NULL
    GROUP BY ALL
), restored AS (
    SELECT *, min(minute) FILTER (NOT is_down) OVER (PARTITION BY site_name ORDER BY minute DESC) AS restored_at
    FROM minutes
)
SELECT site_name, min(minute) AS started_at, restored_at, count(*) AS down_minutes, min(soc) AS lowest_soc
FROM restored
WHERE is_down
GROUP BY ALL
