SELECT region_id, date_trunc('hour', event_time) AS hour_start, count(*) AS detections,
    count(*) FILTER (threat_level IN ('high', 'critical')) AS high_or_critical,
    count(*) FILTER (iff_status = 'foe') AS foes, max(confidence) AS max_confidence
FROM {{landed.detections}}
WHERE event_time IS NOT NULL
GROUP BY ALL
