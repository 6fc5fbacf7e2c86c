SELECT region_id,
    (row_number() OVER (
        PARTITION BY region_id
        ORDER BY predicted_threat = 'high' DESC, adjusted_confidence DESC NULLS LAST,
            event_time DESC NULLS LAST, target_id
    ))::INTEGER AS position,
    target_id, predicted_threat, adjusted_confidence, response_time_sec, event_time
FROM {{gold_threat_assessment}}
QUALIFY position <= 10
