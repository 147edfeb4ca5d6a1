SELECT * EXCLUDE (step, changed_at)
FROM {{registry_steps}}
QUALIFY step = max(step) OVER (PARTITION BY site_name)
