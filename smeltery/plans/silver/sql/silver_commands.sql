SELECT id, alert_id, unit_id, user_id, action, event_time, update_timestamp
FROM {{input.accepted_rows}}
WHERE table_name = 'commands'
