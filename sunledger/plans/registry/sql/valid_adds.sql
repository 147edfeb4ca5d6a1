-- The earliest valid add of each name that the registry lacks.
SELECT * REPLACE (coalesce(enabled, true) AS enabled)
FROM site_changes
WHERE kind = 'add' AND site_name IS NOT NULL AND display_name IS NOT NULL AND source_type IN ('deye', 'sunsynk')
  AND site_name NOT IN (SELECT site_name FROM sites)
QUALIFY row_number() OVER (PARTITION BY site_name ORDER BY changed_at, change_id) = 1
