SELECT id AS detection_id, target_id, region_id, adjusted_confidence, predicted_threat,
    response_time_sec, iff_status, classification, timestamp,
    strftime(timestamp, '%Y%m')::INTEGER AS yyyymm
FROM {{input.scored_detections}}
