SELECT site_name, time, batt_w, soc FROM {{site_minutes}} WHERE local_day = today
