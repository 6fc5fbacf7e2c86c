SELECT id, detection_id, status, msg, threat_level, created_at, update_timestamp
FROM {{input.accepted_rows}}
WHERE table_name = 'alerts'
