SELECT site_name, time AS last_seen, lead(time) OVER (PARTITION BY site_name ORDER BY time) AS recovered_at,
       (epoch_us(coalesce(recovered_at, now)) - epoch_us(time)) // 1000000 AS silent_s
FROM (SELECT DISTINCT site_name, time, now FROM {{local_readings}})
QUALIFY silent_s > 300
