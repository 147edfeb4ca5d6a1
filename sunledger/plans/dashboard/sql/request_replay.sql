WITH asked AS (
    SELECT * FROM dashboard_requests WHERE route = '/api/flow' AND site_param <> ''
), seen AS (
    SELECT request_id, r.*, epoch_us(q.time) - epoch_us(r.time) AS age_us
    FROM asked q
    JOIN {{local_readings}} r
        ON lower(site_name) = lower(site_param) AND r.time > q.time - INTERVAL 10 MINUTE AND r.time <= q.time
    QUALIFY row_number() OVER (
        PARTITION BY request_id, site_name, inverter_name
        ORDER BY r.time DESC, pv1_power DESC, pv2_power DESC, battery_soc DESC, load_power DESC
    ) = 1
)
SELECT request_id, count(site_name) AS inverters,
       round(coalesce(sum(pv_power), 0))::BIGINT AS solar_w,
       round(coalesce(sum(load_power), 0))::BIGINT AS load_w,
       round(coalesce(avg(battery_soc), 0)::DECIMAL(18, 8), 1)::DECIMAL(9, 1) AS soc,
       min(age_us) // 1000000 AS age_s,
       coalesce(age_s > 300, false) AS stale
FROM asked LEFT JOIN seen USING (request_id)
GROUP BY request_id
