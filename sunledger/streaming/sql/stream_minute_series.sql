SELECT site_name, time, inverters, pv_w, load_w, batt_w, grid_w, soc, grid_v FROM {{site_minutes}}
