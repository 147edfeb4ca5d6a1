-- Readings with their local calendar, clock minute and total solar power.
SELECT *,
       time AT TIME ZONE 'Africa/Johannesburg' AS local_time,
       local_time::DATE AS local_day,
       date_trunc('minute', time) AS minute,
       pv1_power + coalesce(pv2_power, 0) AS pv_power,
       max(time) OVER () AS now,
       (max(time) OVER () AT TIME ZONE 'Africa/Johannesburg')::DATE AS today
FROM solar_readings
