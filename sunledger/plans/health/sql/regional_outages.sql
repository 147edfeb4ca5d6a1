WITH RECURSIVE outages AS (
    SELECT *, coalesce(restored_at, 'infinity') AS until, row_number() OVER (ORDER BY started_at, site_name) AS n
    FROM {{grid_outages}}
), linked AS (
    SELECT a.n AS one, b.n AS other
    FROM {{nearby_sites}} JOIN outages a ON a.site_name = here JOIN outages b ON b.site_name = there
    WHERE a.started_at < b.until AND b.started_at < a.until
), reached AS (
    FROM linked UNION SELECT r.one, l.other FROM reached r JOIN linked l ON l.one = r.other
)
SELECT arg_min(site_name, n) AS first_site, min(started_at) AS started_at,
       nullif(max(until), 'infinity') AS restored_at, count(*) AS outages, count(DISTINCT site_name) AS sites
FROM outages JOIN (SELECT one AS n, min(other) AS event FROM reached GROUP BY ALL) USING (n)
GROUP BY event
