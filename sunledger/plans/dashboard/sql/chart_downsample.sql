WITH minutes AS (
    SELECT site_name, to_timestamp(floor((epoch(time) + 7200) / 21600) * 21600 - 7200) AS period_start, time,
           round(pv_w::DECIMAL(24, 8))::BIGINT AS combined_w
    FROM {{site_minutes}}
    WHERE pv_w IS NOT NULL
)
SELECT * FROM minutes
WINDOW period AS (PARTITION BY site_name, period_start)
QUALIFY 1 IN (
    row_number() OVER (period ORDER BY time),
    row_number() OVER (period ORDER BY time DESC),
    row_number() OVER (period ORDER BY combined_w, time),
    row_number() OVER (period ORDER BY combined_w DESC, time)
)
