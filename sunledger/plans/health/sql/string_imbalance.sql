WITH days AS (
    SELECT site_name, inverter_name, local_day, count(*) AS samples, sum(pv2_power)::DOUBLE / sum(pv_power) AS share
    FROM {{local_readings}}
    WHERE pv1_power >= 0 AND pv2_power >= 0 AND pv_power > 50
    GROUP BY ALL
)
SELECT *, median(share) OVER earlier AS usual_share, share / nullif(usual_share, 0) AS relative_share
FROM days
WINDOW earlier AS (
    PARTITION BY site_name, inverter_name
    ORDER BY local_day RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
