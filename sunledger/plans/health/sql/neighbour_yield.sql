WITH days AS (
    SELECT site_name, local_day, pv_kwh::DECIMAL(19, 2) AS pv_kwh,
           pv_kwh / median(pv_kwh::DOUBLE) OVER (PARTITION BY site_name) AS own_index
    FROM {{site_days}}
    WHERE pv_kwh IS NOT NULL
)
SELECT d.*, count(other.site_name) AS neighbours, median(other.own_index) AS neighbour_index
FROM days d
JOIN {{nearby_sites}} ON here = d.site_name AND both_enabled
LEFT JOIN days other ON other.site_name = there AND there <> here AND other.local_day = d.local_day
GROUP BY ALL
