SELECT site_name, * EXCLUDE (site_name), false AS is_new FROM sites
UNION ALL
SELECT site_name, (SELECT coalesce(max(id), 0) FROM sites) + row_number() OVER (ORDER BY changed_at, change_id),
       display_name, source_type, enabled, location, latitude, longitude, inverters, sunsynk_plant_id,
       changed_at, changed_at, true
FROM {{valid_adds}}
