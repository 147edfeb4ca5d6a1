SELECT site_name, powers[1] AS solar, powers[2] AS battery, powers[3] AS grid, powers[4] AS load,
       'R' || (greatest(load_kwh - grid_kwh, 0) * 4.5)::DECIMAL(18, 2) AS savings,
       CASE WHEN batt_temp > 5 THEN batt_temp || '°C' ELSE '—' END AS battery_temp,
       coalesce(strftime(sunrise AT TIME ZONE 'Africa/Johannesburg', '%H:%M'), '—') AS sunrise,
       coalesce(strftime(sunset AT TIME ZONE 'Africa/Johannesburg', '%H:%M'), '—') AS sunset
FROM (
    SELECT *, [
        CASE WHEN abs(w) < 1000 THEN abs(w) || ' W' ELSE (abs(w) + 50) // 100 * 0.1 || ' kW' END
        FOR w IN [solar_w, batt_w, grid_w, load_w]
    ] AS powers
    FROM {{live_flow}}
)
JOIN {{today_energy}} USING (site_name)
LEFT JOIN {{latest_weather}} USING (site_name)
