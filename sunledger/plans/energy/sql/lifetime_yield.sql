WITH points AS (
    SELECT site_name, source_type, inverter_sn, time, max(total_pv_energy) AS kwh,
           lag(kwh) OVER (PARTITION BY site_name, source_type, inverter_sn ORDER BY time) - kwh AS fall
    FROM solar_readings
    WHERE total_pv_energy > 0
    GROUP BY site_name, source_type, inverter_sn, time
)
SELECT site_name, source_type, inverter_sn, arg_min(kwh, time) AS first_kwh, arg_max(kwh, time) AS last_kwh,
       count(*) FILTER (source_type = 'deye' AND fall > 3276.8) AS wraps,
       count(*) FILTER (fall > 0) - wraps AS other_falls,
       (last_kwh - first_kwh + 6553.6 * wraps)::DECIMAL(19, 2) AS yield_kwh
FROM points
GROUP BY site_name, source_type, inverter_sn
