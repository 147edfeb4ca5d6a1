WITH polls AS (
    SELECT site_name, inverter_name, local_day, bool_and(poll_success) AS ok, max(poll_duration_ms) AS ms,
           sum(ok::INT) OVER (PARTITION BY site_name, inverter_name, local_day ORDER BY time) AS successes
    FROM {{local_readings}}
    GROUP BY site_name, inverter_name, local_day, time
), streaks AS (
    SELECT *, count(*) FILTER (NOT ok) OVER (PARTITION BY site_name, inverter_name, local_day, successes) AS streak
    FROM polls
)
SELECT site_name, inverter_name, local_day, count(*) AS polls, count(*) FILTER (NOT ok) AS failed,
       max(streak) AS longest_streak, avg(ms) AS mean_ms, max(ms) AS max_ms
FROM streaks
GROUP BY ALL
