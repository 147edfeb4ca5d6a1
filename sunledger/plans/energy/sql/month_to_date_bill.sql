WITH days AS (
    SELECT site_name, local_day, date_trunc('month', local_day) AS month, coalesce(grid_kwh, 0) AS kwh,
           (sum(coalesce(grid_kwh, 0)) OVER (PARTITION BY site_name, month ORDER BY local_day))::DECIMAL(15, 2)
               AS month_kwh
    FROM {{site_days}}
), blocks AS {{tariff_blocks}}, priced AS (
    SELECT *,
           (SELECT round(sum(greatest(least(month_kwh, high) - low, 0) * price), 2) FROM blocks) AS cost,
           (SELECT count(*) + 1 FROM blocks WHERE high < month_kwh) AS block
    FROM days
)
SELECT site_name, local_day, kwh::DECIMAL(15, 2) AS grid_kwh, month_kwh, block::INT AS block,
       (cost - lag(cost, 1, 0) OVER (PARTITION BY site_name, month ORDER BY local_day))::DECIMAL(18, 2) AS day_cost,
       cost::DECIMAL(18, 2) AS month_cost, round(month_kwh * 4.50, 2)::DECIMAL(18, 2) AS flat_cost
FROM priced
