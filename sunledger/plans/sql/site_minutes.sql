-- Each site's minutes: powers are sums of inverter means, levels are means of all samples.
SELECT site_name, minute AS time, local_day, today, count(*) AS inverters,
       sum(pv) AS pv_w, sum(load) AS load_w, sum(battery) AS batt_w, sum(grid) AS grid_w, sum(draw) AS draw_w,
       list_avg(flatten(list(socs))) AS soc, list_avg(flatten(list(volts))) AS grid_v
FROM (
    SELECT site_name, inverter_name, minute, local_day, today,
           avg(pv_power) AS pv, avg(load_power) AS load, avg(battery_power) AS battery, avg(grid_power) AS grid,
           avg(greatest(coalesce(grid_power, 0), 0)) AS draw, list(battery_soc) AS socs, list(grid_voltage) AS volts
    FROM {{local_readings}}
    GROUP BY ALL
)
GROUP BY ALL
