SELECT (row_number() OVER (ORDER BY event_time DESC, id DESC))::INTEGER AS position,
    id, target_id, region_id, sensor_id, confidence, event_time
FROM {{landed.detections}}
WHERE threat_level = 'critical' AND event_time IS NOT NULL
QUALIFY position <= 100
