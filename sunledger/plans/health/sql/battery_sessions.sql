WITH points AS (
    SELECT *, CASE WHEN battery_power < -15 THEN 'charging' WHEN battery_power > 15 THEN 'discharging' END AS state
    FROM solar_readings
    WHERE battery_power IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_name, inverter_name, time ORDER BY battery_power DESC, battery_soc DESC
    ) = 1
), marked AS (
    SELECT *, (state = lag(state) OVER w AND time <= lag(time) OVER w + INTERVAL 2 HOUR) IS NOT TRUE AS starts
    FROM points
    WINDOW w AS (PARTITION BY site_name, inverter_name ORDER BY time)
)
SELECT site_name, inverter_name, min(time) AS started_at, max(time) AS ended_at, state, count(*) AS points,
       first(battery_soc ORDER BY time) AS soc_start, last(battery_soc ORDER BY time) AS soc_end,
       max(abs(battery_power)) AS peak_w
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY site_name, inverter_name ORDER BY time) AS run FROM marked)
WHERE state IS NOT NULL
GROUP BY site_name, inverter_name, run, state
