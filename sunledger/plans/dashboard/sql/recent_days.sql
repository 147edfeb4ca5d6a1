SELECT site_name, day, (row_number() OVER (PARTITION BY site_name ORDER BY day))::INT AS position,
       coalesce(pv, 0) AS pv, coalesce(load, 0) AS load, coalesce(grid, 0) AS grid,
       coalesce(chg, 0) AS chg, coalesce(dis, 0) AS dis,
       day = (SELECT max(today)::VARCHAR FROM {{local_readings}}) AS in_progress
FROM (FROM {{daily_energy}} QUALIFY row_number() OVER (PARTITION BY site_name ORDER BY day DESC) <= 7)
