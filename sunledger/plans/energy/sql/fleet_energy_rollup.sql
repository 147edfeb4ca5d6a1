WITH days AS (
    SELECT *, coalesce(source_type, 'unregistered') AS v, strftime(local_day, '%Y-%m') AS m, local_day::VARCHAR AS d
    FROM {{site_days}} LEFT JOIN sites USING (site_name)
)
SELECT coalesce(v, 'ALL') AS vendor, coalesce(m, 'ALL') AS month, coalesce(d, 'ALL') AS day,
       count(DISTINCT site_name) AS sites,
       coalesce(sum(pv_kwh), 0)::DECIMAL(19, 2) AS pv_kwh, coalesce(sum(grid_kwh), 0)::DECIMAL(19, 2) AS grid_kwh
FROM days
GROUP BY ROLLUP (v), ROLLUP (m, d)
HAVING count(*) > 0
