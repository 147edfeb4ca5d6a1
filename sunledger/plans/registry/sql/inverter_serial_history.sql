WITH points AS (
    SELECT site_name, inverter_name, time, max(inverter_sn) AS inverter_sn FROM solar_readings GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY site_name, inverter_name ORDER BY time)
              - row_number() OVER (PARTITION BY site_name, inverter_name, inverter_sn ORDER BY time) AS island
    FROM points
)
SELECT site_name, inverter_name, (row_number() OVER inverter)::INT AS period, inverter_sn,
       lag(inverter_sn) OVER inverter AS previous_sn,
       min(time) AS first_time, max(time) AS last_time, count(*) AS points
FROM islands
GROUP BY site_name, inverter_name, inverter_sn, island
WINDOW inverter AS (PARTITION BY site_name, inverter_name ORDER BY min(time))
