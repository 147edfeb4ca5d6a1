WITH kept AS (
    SELECT *, max(daily_grid_import) FILTER (hour(local_time) >= 1) OVER (PARTITION BY site_name, local_day)
        AS settled_kwh
    FROM {{local_readings}}
    WHERE daily_grid_import BETWEEN 0 AND 9000
)
SELECT site_name, local_day, max(daily_grid_import) AS reported_kwh, settled_kwh,
       (reported_kwh - settled_kwh)::DECIMAL(9, 2) AS excess_kwh,
       max(time) FILTER (daily_grid_import > settled_kwh) AS carried_until
FROM kept
GROUP BY site_name, local_day, settled_kwh
HAVING reported_kwh > settled_kwh
