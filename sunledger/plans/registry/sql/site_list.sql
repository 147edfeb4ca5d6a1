SELECT site_name AS name, display_name AS display, row_number() OVER (ORDER BY display_name, site_name) AS position
FROM sites
WHERE enabled
