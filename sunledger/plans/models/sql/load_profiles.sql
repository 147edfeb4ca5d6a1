-- Each site's relative load in every local hour.
WITH means AS (
    SELECT site_name, hour(local_time) AS h, avg(load_power) AS w
    FROM {{local_readings}}
    WHERE load_power > 0 AND load_power < 65535
    GROUP BY ALL
)
SELECT site_name, h::INT AS hour, coalesce(w / avg(w) OVER (PARTITION BY site_name), 1) AS relative_load
FROM (SELECT DISTINCT site_name, unnest(range(24)) AS h FROM means) LEFT JOIN means USING (site_name, h)
