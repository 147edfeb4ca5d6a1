WITH adds AS (
    SELECT DISTINCT * FROM site_changes WHERE kind = 'add'
), checked AS (
    SELECT *, [
        CASE WHEN site_name IS NULL THEN 'missing_name' END,
        CASE WHEN display_name IS NULL THEN 'missing_display_name' END,
        CASE WHEN (source_type IN ('deye', 'sunsynk')) IS NOT TRUE THEN 'bad_source_type' END,
        CASE WHEN site_name IN (SELECT site_name FROM sites) OR EXISTS (
            FROM adds e
            WHERE e.site_name = a.site_name AND (e.changed_at, e.change_id) < (a.changed_at, a.change_id)
              AND e.display_name IS NOT NULL AND e.source_type IN ('deye', 'sunsynk')
        ) THEN 'name_taken' END
    ] AS found
    FROM adds a
)
SELECT change_id, site_name, coalesce(enabled, true) AS enabled, list_count(found) = 0 AS accepted,
       [v FOR v IN found IF v IS NOT NULL] AS violations
FROM checked
