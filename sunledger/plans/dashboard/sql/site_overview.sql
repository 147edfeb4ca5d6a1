SELECT site_name, solar_w, batt_w, grid_w, load_w, soc, stale, flow.has_data, load_kwh, grid_kwh, pv_kwh, self_suff,
       month_pv_kwh, month_grid_kwh, peak_load, temp_c, cloud_cover, description,
       CASE WHEN soc > 60 THEN 'green' WHEN soc > 25 THEN 'amber' ELSE 'red' END AS soc_band,
       CASE WHEN self_suff > 80 THEN 'green' WHEN self_suff > 50 THEN 'amber' ELSE 'red' END AS self_suff_band,
       CASE WHEN coalesce(cloud_cover, 0) < 30 THEN 'low' WHEN cloud_cover < 70 THEN 'medium' ELSE 'high' END
           AS cloud_band
FROM {{live_flow}} flow
JOIN {{today_energy}} USING (site_name)
JOIN {{monthly_report}} USING (site_name)
JOIN {{today_peaks}} USING (site_name)
LEFT JOIN {{latest_weather}} USING (site_name)
