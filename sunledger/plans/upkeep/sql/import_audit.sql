WITH stored AS (
    SELECT site_name, inverter_name, time, count(*) AS n, count(DISTINCT r) AS variants
    FROM solar_readings r
    GROUP BY ALL
), legacy AS (
    SELECT 'Quillfield Works' AS site_name, inverter_name, time, count(*) AS old
    FROM legacy_readings
    GROUP BY inverter_name, time
)
SELECT site_name, coalesce(sum(n), 0)::BIGINT AS stored_rows, min(stored.time) AS earliest, max(stored.time) AS latest,
       coalesce(sum(n - variants), 0)::BIGINT AS repeated_rows, count(*) FILTER (variants > 1) AS conflicts,
       coalesce(sum(old), 0)::BIGINT AS legacy_rows, count(*) FILTER (n IS NULL) AS legacy_missing
FROM stored FULL JOIN legacy USING (site_name, inverter_name, time)
GROUP BY ALL
