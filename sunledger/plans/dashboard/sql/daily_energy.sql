WITH closing AS (
    SELECT * FROM {{local_readings}}
    WHERE time > now - INTERVAL 336 HOUR AND daily_pv_energy IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_name, inverter_name, local_day
        ORDER BY time DESC, daily_pv_energy DESC, daily_battery_charge DESC, daily_battery_discharge DESC,
                 daily_grid_import DESC, daily_load_energy DESC
    ) = 1
)
SELECT site_name, local_day::VARCHAR AS day,
       sum(daily_pv_energy)::DECIMAL(19, 2) AS pv,
       max(daily_load_energy)::DECIMAL(19, 2) AS load,
       max(daily_grid_import)::DECIMAL(19, 2) AS grid,
       sum(daily_battery_charge)::DECIMAL(19, 2) AS chg,
       sum(daily_battery_discharge)::DECIMAL(19, 2) AS dis
FROM closing
GROUP BY ALL
