SELECT DISTINCT ON (alert_id)
    alert_id, detection_id, region_id, threat_level, command_id, action, user_id,
    timestamp AS event_time
FROM {{input.answered_alerts}}
ORDER BY issued_at DESC NULLS LAST, issued_id DESC
