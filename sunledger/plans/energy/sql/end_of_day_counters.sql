SELECT site_name, inverter_name, local_day, time, inverter_sn, daily_pv_energy, daily_battery_charge,
       daily_battery_discharge, daily_grid_import, daily_grid_export, daily_load_energy
FROM {{local_readings}}
WHERE daily_pv_energy IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site_name, inverter_name, local_day
    ORDER BY time DESC, inverter_sn DESC, daily_pv_energy DESC, daily_battery_charge DESC, daily_battery_discharge DESC,
             daily_grid_import DESC, daily_grid_export DESC, daily_load_energy DESC
) = 1
