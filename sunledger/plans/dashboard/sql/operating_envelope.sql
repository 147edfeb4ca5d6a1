SELECT site_name, min(time) AS first_minute, max(time) AS last_minute,
       (ceil(nullif(max(abs(round(batt_w, 8))), 0) / 500) * 500)::BIGINT AS batt_limit_w,
       coalesce(floor(min(volts) FILTER (volts > 100) / 5) * 5 - 10, 215)::BIGINT AS volt_low,
       coalesce(ceil(max(volts) FILTER (volts > 100) / 5) * 5 + 5, 260)::BIGINT AS volt_high
FROM (SELECT *, round(grid_v, 8) AS volts FROM {{site_minutes}})
WHERE local_day = today
GROUP BY ALL
