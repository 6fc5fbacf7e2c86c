SELECT id, source_id, target_sensor_id, effect, impact_domain, level, event_time
FROM {{input.accepted_rows}}
WHERE table_name = 'cyber_ew_events'
