-- The hours on which the load forecast is tested, with their load and the naive baseline.
WITH inverters AS (
    SELECT site_name, inverter_name, date_trunc('hour', local_time) AS local_hour, today - local_day AS age,
           avg(load_power) AS w
    FROM {{local_readings}}
    WHERE load_power < 65535
    GROUP BY ALL
), hours AS (
    SELECT site_name, local_hour, hour(local_hour) AS h, age, sum(w) AS w FROM inverters GROUP BY ALL
)
SELECT site_name, local_hour AT TIME ZONE 'Africa/Johannesburg' AS hour_start, w AS actual_w, baseline_w
FROM hours
JOIN (SELECT site_name, h, arg_min(w, age) AS baseline_w FROM hours WHERE age > 3 GROUP BY ALL) USING (site_name, h)
WHERE age BETWEEN 1 AND 3
