SELECT site_name,
       (round_even((load * 10)::DOUBLE, 0) / 10)::DECIMAL(15, 1) AS load_kwh,
       (round_even((grid * 10)::DOUBLE, 0) / 10)::DECIMAL(15, 1) AS grid_kwh,
       (round_even((pv * 10)::DOUBLE, 0) / 10)::DECIMAL(15, 1) AS pv_kwh,
       least(greatest(round_even(((load - grid) * 10000)::BIGINT / (load * 100)::BIGINT, 0), 0), 100)::INT AS self_suff,
       (round_even((greatest(load - grid, 0) * 450)::DOUBLE, 0) / 100)::DECIMAL(15, 2) AS savings,
       has_data
FROM (
    SELECT site_name, coalesce(load, 1) AS load, coalesce(grid, 0) AS grid, coalesce(pv, 0) AS pv,
           today IS NOT NULL AS has_data
    FROM sites LEFT JOIN (FROM {{site_day_usage}} WHERE local_day = today) USING (site_name)
    WHERE enabled
)
