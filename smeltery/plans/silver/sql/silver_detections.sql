SELECT id, sensor_id, target_id, target_domain, region_id, lat, lon, altitude_depth, speed_kmh,
    heading_deg, confidence, iff_status, threat_level, event_time
FROM {{input.accepted_rows}}
WHERE table_name = 'detections'
