WITH RECURSIVE near AS (
    SELECT here, there FROM {{nearby_sites}} WHERE both_enabled
), reached AS (
    FROM near UNION SELECT r.here, n.there FROM reached r JOIN near n ON n.here = r.there
)
SELECT here AS site_name, min(there) AS neighbourhood, count(*) AS members,
       (SELECT count(*) - 1 FROM near WHERE near.here = reached.here) AS links
FROM reached
GROUP BY here
