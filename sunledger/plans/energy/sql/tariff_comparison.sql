SELECT *, CASE sign(flat_cost - block_cost) WHEN -1 THEN 'flat' WHEN 1 THEN 'block' END AS cheaper,
       abs(flat_cost - block_cost)::DECIMAL(18, 2) AS difference
FROM (
    SELECT site_name, date_trunc('month', local_day)::DATE AS month_start, count(*) AS days,
           sum(grid_kwh)::DECIMAL(15, 2) AS grid_kwh, round(sum(grid_kwh) * 4.50, 2)::DECIMAL(18, 2) AS flat_cost,
           sum(day_cost)::DECIMAL(18, 2) AS block_cost
    FROM {{month_to_date_bill}}
    GROUP BY ALL
)
