WITH span AS (
    SELECT epoch_us(min(time)) AS first_us, epoch_us(max(time)) AS last_us,
           unnest(generate_series(min(local_day), max(local_day), INTERVAL 1 DAY))::DATE AS local_day
    FROM {{local_readings}}
), days AS (
    SELECT site_name, unnest(calendar, recursive := true)
    FROM (
        SELECT site_name, (
            SELECT list({
                local_day: local_day,
                opens: greatest(epoch_us(local_day - INTERVAL 2 HOUR), first_us),
                closes: least(epoch_us(local_day + INTERVAL 22 HOUR), last_us)
            }) FROM span
        ) AS calendar
        FROM sites
        WHERE enabled
    )
), polls AS (
    -- One poll at the epoch per site opens the silence before its first real one.
    SELECT site_name, epoch_us(time) AS us FROM solar_readings WHERE poll_success UNION SELECT site_name, 0 FROM sites
), silences AS (
    SELECT site_name, us + 300000000 AS since, lead(us) OVER (PARTITION BY site_name ORDER BY us) AS until FROM polls
), gaps AS (
    SELECT site_name, local_day, closes - opens AS observed,
           greatest(least(until, closes) - greatest(since, opens), 0) AS gap
    FROM days JOIN silences USING (site_name)
)
SELECT site_name, local_day, (observed * 0.000001)::DECIMAL(11, 6) AS observed_s,
       ((observed - sum(gap))::BIGINT * 0.000001)::DECIMAL(11, 6) AS fresh_s,
       (max(gap) * 0.000001)::DECIMAL(11, 6) AS longest_gap_s
FROM gaps
GROUP BY site_name, local_day, observed
