WITH months AS (
    SELECT site_name, date_trunc('month', local_day)::DATE AS month_start,
           sum(load_kwh)::DECIMAL(19, 1) AS load_kwh, sum(grid_kwh)::DECIMAL(19, 1) AS grid_kwh
    FROM {{daily_savings}}
    GROUP BY ALL
), placed AS (
    SELECT *,
           least(greatest(round_even(((load_kwh - grid_kwh) * 1000)::BIGINT / (load_kwh * 10)::BIGINT, 0), 0), 100)::INT
               AS self_suff,
           rank() OVER (PARTITION BY month_start ORDER BY self_suff DESC) AS place
    FROM months
    WHERE load_kwh > 0
)
SELECT m.*, earlier.place - m.place AS places_gained
FROM placed m
LEFT JOIN placed earlier ON earlier.site_name = m.site_name AND earlier.month_start + INTERVAL 1 MONTH = m.month_start
