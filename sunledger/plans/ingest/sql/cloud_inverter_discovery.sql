WITH chosen AS (
    SELECT site_name, inverters, coalesce(nullif(sunsynk_plant_id, ''), (
        SELECT arg_min(plant_id, list_position) FROM cloud_plants p WHERE p.site_name = s.site_name
    )) AS plant_id
    FROM sites s
    WHERE enabled AND source_type = 'sunsynk'
), lists AS (
    SELECT site_name, plant_id,
           [sn FOR sn IN [coalesce(nullif(e.sn, ''), e.serial_num) FOR e IN p.inverters] IF sn <> ''] AS found,
           if(len(found) > 0, found, [e.inverter_sn FOR e IN c.inverters IF e.inverter_sn <> '']) AS serials
    FROM chosen c LEFT JOIN cloud_plants p USING (site_name, plant_id)
    WHERE plant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_name ORDER BY list_position) = 1
)
SELECT site_name, n::INT AS position, 'Inverter_' || n AS inverter_name, serials[n] AS inverter_sn, plant_id,
       if(len(found) > 0, 'plant', 'registry') AS origin
FROM (SELECT *, generate_subscripts(serials, 1) AS n FROM lists)
