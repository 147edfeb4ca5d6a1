-- Each site's solar yield and grid import per local day; null where no counter is plausible.
SELECT site_name, local_day, today, sum(pv) AS pv_kwh, max(grid) AS grid_kwh
FROM (
    SELECT site_name, inverter_name, local_day, today,
           last(daily_pv_energy ORDER BY time, daily_pv_energy) FILTER (daily_pv_energy > 0) AS pv,
           max(daily_grid_import) FILTER (daily_grid_import BETWEEN 0.01 AND 9000) AS grid
    FROM {{local_readings}}
    GROUP BY ALL
)
GROUP BY ALL
