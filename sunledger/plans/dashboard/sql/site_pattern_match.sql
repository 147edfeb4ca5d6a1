WITH asked AS (
    SELECT site_param, count(*) AS requests,
           CASE WHEN regexp_full_match(site_param, '(?s)([^\\]|\\.)*') THEN lower(site_param) END AS pattern
    FROM dashboard_requests
    WHERE site_param IS NOT NULL
    GROUP BY site_param
), names AS (
    SELECT site_name, count(*) AS n FROM solar_readings GROUP BY ALL
)
SELECT site_param, requests, count(site_name) AS sites_matched, coalesce(sum(n), 0)::BIGINT AS readings,
       min(site_name) AS first_site
FROM asked LEFT JOIN names ON lower(site_name) LIKE pattern ESCAPE '\'
GROUP BY ALL
