WITH inverters AS (
    SELECT local_day, to_timestamp(epoch_us(time) // 3600000000 * 3600) AS hour_start, site_name, inverter_name,
           avg(greatest(coalesce(grid_power, 0), 0)) AS w
    FROM {{local_readings}}
    GROUP BY ALL
), hours AS (
    SELECT local_day, hour_start, site_name, round(sum(w)::DECIMAL(24, 8))::BIGINT AS site_w,
           (sum(site_w) OVER (PARTITION BY hour_start))::BIGINT AS fleet_w
    FROM inverters
    GROUP BY local_day, hour_start, site_name
)
SELECT local_day, (row_number() OVER (PARTITION BY hour_start ORDER BY site_w DESC, site_name))::INT AS place,
       hour_start, fleet_w, site_name, site_w
FROM hours
QUALIFY place <= 10 AND rank() OVER (PARTITION BY local_day ORDER BY fleet_w DESC, hour_start) = 1
