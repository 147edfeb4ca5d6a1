-- The advice for every site and minute, without the wording of its message.
WITH minutes AS (
    SELECT site_name, time, round(coalesce(pv_w, 0)::DECIMAL(24, 8))::BIGINT AS solar_w,
           round(coalesce(soc, 0)::DECIMAL(18, 8), 1)::DECIMAL(9, 1) AS soc,
           hour(time AT TIME ZONE 'Africa/Johannesburg') AS h
    FROM {{site_minutes}}
)
SELECT * EXCLUDE (h),
       CASE WHEN h NOT BETWEEN 6 AND 17 THEN 'night' WHEN h <= 9 AND solar_w < 500 THEN 'morning' ELSE 'day' END
           AS period,
       CASE
           WHEN period = 'day' AND solar_w > 3000 THEN 'green'
           WHEN soc > MAP {'night': 70, 'morning': 60, 'day': 80}[period] THEN 'green'
           WHEN period = 'day' AND solar_w > 1000 THEN 'amber'
           WHEN soc > MAP {'night': 40, 'morning': 30, 'day': 40}[period] THEN 'amber'
           ELSE 'red'
       END AS severity
FROM minutes
