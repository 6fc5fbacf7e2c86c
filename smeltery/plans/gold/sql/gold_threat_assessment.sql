SELECT DISTINCT ON (target_id, region_id)
    target_id, region_id, iff_status, adjusted_confidence, predicted_threat, distance_km,
    response_time_sec, timestamp AS event_time
FROM {{input.scored_detections}} d
WHERE region_id IS NOT NULL
ORDER BY d.event_time DESC NULLS LAST, id DESC
