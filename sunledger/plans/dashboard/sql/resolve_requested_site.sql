WITH offered AS {{site_list}}
SELECT request_id, coalesce(arg_min(name, position), (SELECT name FROM offered WHERE position = 1)) AS site_name,
       count(name) > 0 AS matched
FROM dashboard_requests LEFT JOIN offered ON lower(name) = lower(site_param) AND site_param <> ''
GROUP BY request_id
