WITH minutes AS (
    SELECT site_name, local_day, round(coalesce(COLUMNS('(pv|load|batt|grid)_w'), 0)::DECIMAL(24, 8)) AS '\1'
    FROM {{site_minutes}}
)
SELECT site_name, local_day,
       CASE WHEN grid > 15 THEN 'importing' WHEN grid < -15 THEN 'exporting' ELSE 'idle' END AS grid_state,
       CASE WHEN batt > 15 THEN 'discharging' WHEN batt < -15 THEN 'charging' ELSE 'idle' END AS battery_state,
       CASE WHEN abs(grid) >= 2500 THEN 'fast' WHEN abs(grid) >= 600 THEN 'medium' WHEN abs(grid) >= 15 THEN 'slow'
            ELSE 'idle' END AS grid_speed,
       CASE WHEN abs(batt) >= 2500 THEN 'fast' WHEN abs(batt) >= 600 THEN 'medium' WHEN abs(batt) >= 15 THEN 'slow'
            ELSE 'idle' END AS battery_speed,
       pv > 50 AS solar_active, load > 50 AS load_active, count(*) AS minutes
FROM minutes
GROUP BY ALL
