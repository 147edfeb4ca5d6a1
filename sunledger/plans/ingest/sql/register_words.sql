-- Each distinct Modbus poll with the first entry, if any, for every register of the map.
SELECT *, [e FOR e IN registers IF e.address = address][1] AS entry
FROM (
    SELECT *, unnest((SELECT list(m) FROM register_map m), recursive := true)
    FROM (SELECT DISTINCT * FROM modbus_polls)
)
