WITH points AS (
    SELECT * FROM {{local_readings}}
    WHERE battery_soc + daily_battery_charge + daily_battery_discharge IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_name, inverter_name, time
        ORDER BY battery_soc DESC, daily_battery_charge DESC, daily_battery_discharge DESC
    ) = 1
), samples AS (
    SELECT site_name, inverter_name, lag(battery_soc) OVER day - battery_soc AS fall,
           daily_battery_discharge - lag(daily_battery_discharge) OVER day AS rise
    FROM points
    WINDOW day AS (PARTITION BY site_name, inverter_name, local_day ORDER BY time)
    QUALIFY fall >= 5 AND rise > 0 AND daily_battery_charge = lag(daily_battery_charge) OVER day
)
SELECT site_name, inverter_name, count(*) AS samples, median(100 * rise::DOUBLE / fall) AS capacity_kwh
FROM samples
GROUP BY ALL
