SELECT DISTINCT ON (unit_id)
    unit_id, id AS status_id, region_id, lat, lon, health_percent, status, event_time
FROM {{input.unit_status_updates}}
WHERE unit_id IS NOT NULL
ORDER BY event_time DESC NULLS LAST, id DESC
