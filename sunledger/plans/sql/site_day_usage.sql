-- Each site's unrounded load, import and solar counters per local day, from 01:00 on.
WITH newest AS (
    SELECT * FROM {{local_readings}}
    WHERE hour(local_time) >= 1 AND daily_load_energy > 0 AND daily_load_energy < 200
    QUALIFY row_number() OVER (
        PARTITION BY site_name, inverter_name, local_day
        ORDER BY time DESC, daily_load_energy DESC, daily_grid_import DESC, daily_pv_energy DESC
    ) = 1
)
SELECT site_name, local_day, today,
       last(daily_load_energy ORDER BY coalesce(daily_grid_import > 0, false), daily_load_energy) AS load,
       coalesce(max(daily_grid_import), 0) AS grid,
       coalesce(sum(daily_pv_energy), 0) AS pv
FROM newest
GROUP BY ALL
