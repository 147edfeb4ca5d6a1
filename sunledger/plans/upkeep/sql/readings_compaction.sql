SELECT local_day, sum(copies)::BIGINT AS rows_in, count(*) AS rows_out, count(DISTINCT site_name) AS sites,
       min(time) AS first_time, max(time) AS last_time, sum(load_power)::DECIMAL(19, 2) AS load_sum
FROM (SELECT *, count(*) AS copies FROM {{local_readings}} GROUP BY ALL)
GROUP BY ALL
