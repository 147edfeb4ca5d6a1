-- Every site after each of its changes, applied one at a time. Step 0 is the site as registered or added.
WITH RECURSIVE starts AS (
    SELECT * EXCLUDE (id, created_at, updated_at) FROM sites
    UNION ALL BY NAME
    SELECT * EXCLUDE (kind, inverter_index, inverter_sn) FROM {{valid_adds}}
), edits AS (
    SELECT c.*, row_number() OVER (PARTITION BY c.site_name ORDER BY c.changed_at, c.change_id) AS step
    FROM (SELECT DISTINCT * FROM site_changes) c JOIN starts s ON s.site_name = c.site_name
    WHERE s.change_id IS NULL OR (c.changed_at, c.change_id) > (s.changed_at, s.change_id)
), steps AS (
    SELECT 0::BIGINT AS step, changed_at, site_name, display_name, source_type, enabled, location, latitude, longitude,
           inverters, sunsynk_plant_id
    FROM starts
    UNION ALL
    SELECT e.step, e.changed_at, s.site_name, s.display_name, s.source_type,
           if(kind = 'enable', coalesce(e.enabled, s.enabled), s.enabled),
           if(kind = 'locate', e.location, s.location),
           if(kind = 'locate', e.latitude, s.latitude),
           if(kind = 'locate', e.longitude, s.longitude),
           list_transform(s.inverters, lambda entry, i: if(
               kind = 'serial' AND i - 1 = inverter_index AND entry IS NOT NULL,
               struct_update(entry, inverter_sn := e.inverter_sn), entry
           )),
           s.sunsynk_plant_id
    FROM steps s JOIN edits e ON e.site_name = s.site_name AND e.step = s.step + 1
)
SELECT * FROM steps
