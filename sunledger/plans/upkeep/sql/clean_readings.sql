SELECT time, site_name, inverter_name, (pv1_power + coalesce(pv2_power, 0))::DECIMAL(10, 2) AS pv_w,
       if(grid_power > 0, grid_power, 0)::DECIMAL(9, 2) AS grid_draw_w,
       if(inverter_temp < 100, inverter_temp, NULL) AS inverter_temp,
       if(dc_temp < 100, dc_temp, NULL) AS dc_temp,
       if(battery_temp > 0, battery_temp, NULL) AS battery_temp,
       if(daily_pv_energy > 0, daily_pv_energy, NULL) AS daily_pv_energy,
       if(daily_load_energy > 0 AND daily_load_energy < 200, daily_load_energy, NULL) AS daily_load_energy,
       if(daily_grid_import BETWEEN 0.01 AND 9000, daily_grid_import, NULL) AS daily_grid_import
FROM solar_readings
