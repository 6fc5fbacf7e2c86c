SELECT id, unit_id, region_id, lat, lon, health_percent, max_range_km, status, event_time
FROM {{input.accepted_rows}}
WHERE table_name = 'unit_status_updates'
