WITH points AS (
    SELECT site_name, inverter_name, epoch_us(time) AS us, max(load_power)::DOUBLE AS w
    FROM solar_readings
    WHERE load_power IS NOT NULL
    GROUP BY ALL
), marks AS (
    SELECT site_name, inverter_name,
           unnest(generate_series((min(us) + 899999999) // 900000000 * 900000000, max(us), 900000000)) AS mark
    FROM points
    GROUP BY site_name, inverter_name
)
SELECT m.site_name, m.inverter_name, to_timestamp(mark // 1000000) AS time,
       CASE WHEN a.us = mark THEN a.w WHEN b.us - a.us <= 7200e6 THEN a.w + (b.w - a.w) * (mark - a.us) / (b.us - a.us)
       END AS load_w,
       CASE WHEN a.us = mark THEN 'measured' WHEN b.us - a.us <= 7200e6 THEN 'interpolated' ELSE 'gap' END AS origin
FROM marks m
ASOF JOIN points a ON a.site_name = m.site_name AND a.inverter_name = m.inverter_name AND mark >= a.us
ASOF JOIN points b ON b.site_name = m.site_name AND b.inverter_name = m.inverter_name AND mark <= b.us
