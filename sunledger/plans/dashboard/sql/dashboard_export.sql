WITH members AS (
    SELECT 'live_flow' AS report, site_name, '' AS day, field, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{live_flow}})
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (site_name))))
    UNION ALL
    SELECT 'monthly_report', site_name, '', field, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{monthly_report}})
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (site_name))))
    UNION ALL
    SELECT 'latest_weather', site_name, '', field, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{latest_weather}})
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (site_name))))
    UNION ALL
    SELECT 'daily_energy', site_name, day, field, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{daily_energy}})
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (site_name, day))))
)
SELECT report, site_name, day, field,
       CASE WHEN value IS NULL THEN 'null' WHEN value IN ('true', 'false') THEN 'boolean'
            WHEN regexp_full_match(value, '-?\d+') THEN 'number' ELSE 'string' END AS json_type,
       CASE WHEN field IN ('last_poll', 'last_updated', 'sunrise', 'sunset')
            THEN replace(strftime(value::TIMESTAMPTZ AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '')
            ELSE value END AS value
FROM members
