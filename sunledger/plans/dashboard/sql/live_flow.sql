WITH newest AS (
    SELECT * FROM {{local_readings}}
    WHERE time > now - INTERVAL 10 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY site_name, inverter_name
        ORDER BY time DESC, pv1_power DESC, pv2_power DESC, battery_voltage DESC, battery_power DESC, battery_soc DESC,
                 battery_temp DESC, grid_voltage DESC, grid_frequency DESC, grid_power DESC, load_power DESC
    ) = 1
)
SELECT site_name,
       round(coalesce(sum(pv_power), 0))::BIGINT AS solar_w,
       round(coalesce(sum(battery_power), 0))::BIGINT AS batt_w,
       round(coalesce(sum(grid_power), 0))::BIGINT AS grid_w,
       round(coalesce(sum(load_power), 0))::BIGINT AS load_w,
       round(coalesce(avg(battery_soc), 0)::DECIMAL(18, 8), 1)::DECIMAL(9, 1) AS soc,
       round(coalesce(avg(battery_temp), 0)::DECIMAL(18, 8), 1)::DECIMAL(9, 1) AS batt_temp,
       round(coalesce(avg(battery_voltage), 0)::DECIMAL(18, 8), 2)::DECIMAL(9, 2) AS batt_v,
       round(coalesce(avg(grid_voltage), 0)::DECIMAL(18, 8), 1)::DECIMAL(9, 1) AS grid_v,
       round(coalesce(avg(grid_frequency), 0)::DECIMAL(18, 8), 2)::DECIMAL(9, 2) AS grid_hz,
       max(time) AS last_poll,
       min(epoch_us(now) - epoch_us(time)) // 1000000 AS age_s,
       coalesce(age_s > 300, false) AS stale,
       last_poll IS NOT NULL AS has_data
FROM sites LEFT JOIN newest USING (site_name)
WHERE enabled
GROUP BY site_name
