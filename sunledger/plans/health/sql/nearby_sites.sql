-- Every ordered pair of sites within 2 km by the haversine formula, each site with itself included.
SELECT a.site_name AS here, b.site_name AS there, a.enabled AND b.enabled AS both_enabled
FROM sites a
JOIN sites b ON 2 * 6371 * asin(sqrt(least(1, coalesce(
    sin(radians(a.latitude::DOUBLE - b.latitude) / 2) ^ 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude::DOUBLE - b.longitude) / 2) ^ 2,
    1
)))) <= 2
