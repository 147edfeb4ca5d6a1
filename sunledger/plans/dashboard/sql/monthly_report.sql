WITH totals AS (
    SELECT s.site_name,
           (round_even((coalesce(sum(pv_kwh), 0) * 10)::DOUBLE, 0) / 10)::DECIMAL(15, 1) AS month_pv_kwh,
           (round_even((coalesce(sum(grid_kwh), 0) * 10)::DOUBLE, 0) / 10)::DECIMAL(15, 1) AS month_grid_kwh
    FROM sites s LEFT JOIN {{site_days}} d ON d.site_name = s.site_name AND local_day >= date_trunc('month', today)
    WHERE enabled
    GROUP BY ALL
), blocks AS {{tariff_blocks}}
SELECT *,
       round(month_pv_kwh * 4.50, 2)::DECIMAL(18, 2) AS pv_value_flat,
       round(month_grid_kwh * 4.50, 2)::DECIMAL(18, 2) AS grid_cost_flat,
       (SELECT round(sum(greatest(least(month_pv_kwh, high) - low, 0) * price), 2) FROM blocks)::DECIMAL(18, 2)
           AS pv_value_block,
       (SELECT round(sum(greatest(least(month_grid_kwh, high) - low, 0) * price), 2) FROM blocks)::DECIMAL(18, 2)
           AS grid_cost_block
FROM totals
