WITH readings AS {{local_readings}}, pairs AS (
    SELECT site_name, inverter_name, local_day,
           (max(pv_power) + lag(max(pv_power)) OVER day) / 2000 AS kw,
           (epoch_us(time) - epoch_us(lag(time) OVER day)) / 3600e6 AS hours
    FROM readings
    WHERE pv_power IS NOT NULL
    GROUP BY site_name, inverter_name, local_day, time
    WINDOW day AS (PARTITION BY site_name, inverter_name, local_day ORDER BY time)
), integrals AS (
    SELECT site_name, inverter_name, local_day, sum(kw * hours) AS kwh, sum(hours) AS covered
    FROM pairs
    WHERE hours <= 2
    GROUP BY ALL
), counters AS (
    SELECT site_name, inverter_name, local_day,
           last(daily_pv_energy ORDER BY time, daily_pv_energy) FILTER (daily_pv_energy > 0) AS counter_kwh
    FROM readings
    GROUP BY ALL
)
SELECT site_name, inverter_name, local_day, coalesce(kwh, 0) AS power_kwh, coalesce(covered, 0) AS covered_hours,
       counter_kwh, power_kwh / counter_kwh AS ratio
FROM counters LEFT JOIN integrals USING (site_name, inverter_name, local_day)
