WITH shown AS (
    SELECT site_name, local_day,
           (round_even((load * 10)::DOUBLE, 0) / 10)::DECIMAL(15, 1) AS load_kwh,
           (round_even((grid * 10)::DOUBLE, 0) / 10)::DECIMAL(15, 1) AS grid_kwh
    FROM {{site_day_usage}}
)
SELECT *,
       round(greatest(load_kwh - grid_kwh, 0) * 4.50, 2)::DECIMAL(18, 2) AS savings_flat,
       round(greatest(0, (
           SELECT sum((greatest(least(load_kwh, high), low) - greatest(least(grid_kwh, high), low)) * price)
           FROM {{tariff_blocks}}
       )), 2)::DECIMAL(18, 2) AS savings_block
FROM shown
