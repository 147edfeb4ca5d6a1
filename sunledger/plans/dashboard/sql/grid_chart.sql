SELECT site_name, time, grid_w, grid_v FROM {{site_minutes}} WHERE local_day = today
