SELECT site_name, date_trunc('month', local_day)::DATE AS month_start, count(*)::INT AS days,
       coalesce(sum(pv_kwh), 0)::DECIMAL(19, 2) AS pv_kwh, coalesce(sum(grid_kwh), 0)::DECIMAL(19, 2) AS grid_kwh
FROM {{site_days}}
GROUP BY ALL
