SELECT poll_id, time, site_name, inverter_sn,
       row_number() OVER (PARTITION BY site_name, inverter_sn ORDER BY time, poll_id) AS poll_number
FROM (SELECT DISTINCT * FROM cloud_polls) JOIN {{cloud_poll_triage}} USING (poll_id)
WHERE outcome = 'ok'
QUALIFY poll_number % 5 = 1
