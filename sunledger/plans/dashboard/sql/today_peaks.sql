SELECT s.site_name, coalesce(max(pv_w), 0) AS peak_pv, coalesce(max(load_w), 0) AS peak_load,
       coalesce(max(draw_w), 0) AS peak_grid
FROM sites s
LEFT JOIN {{site_minutes}} m
    ON m.site_name = s.site_name AND time AT TIME ZONE 'Africa/Johannesburg' >= today + INTERVAL 1 HOUR
WHERE enabled
GROUP BY ALL
