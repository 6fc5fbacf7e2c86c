SELECT alert_id, detection_id, command_id, target_id, region_id, user_id, threat_level,
    msg AS message, action, status, classification, timestamp,
    strftime(timestamp, '%Y%m')::INTEGER AS yyyymm
FROM {{input.answered_alerts}}
