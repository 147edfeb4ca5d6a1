WITH steps AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY site_name ORDER BY step) AS next_change FROM {{registry_steps}}
), entries AS (
    SELECT *, unnest(inverters) AS entry FROM steps WHERE enabled AND source_type = 'deye'
), polls AS (
    SELECT *, to_timestamp(epoch_us(time) // 300000000 * 300) AS loaded_at FROM modbus_polls
)
SELECT DISTINCT poll_id, time, loaded_at, site_name, entry.name AS inverter_name, entry.inverter_sn
FROM polls JOIN entries ON entry.dongle_serial = polls.dongle_serial
WHERE (changed_at > loaded_at) IS NOT TRUE AND (next_change <= loaded_at) IS NOT TRUE
  AND entry.name IS NOT NULL AND entry.inverter_sn NOT LIKE 'CONFIRM%'
