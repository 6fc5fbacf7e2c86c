WITH periods AS (
    SELECT *, lead(event_time, 1, 'infinity')
        OVER (PARTITION BY target_sensor_id ORDER BY event_time, id) AS until
    FROM {{landed.cyber_ew_events}} WHERE event_time IS NOT NULL
)
SELECT d.sensor_id, c.effect, count(*) AS detections,
    count(*) / sum(count(*)) OVER (PARTITION BY d.sensor_id) AS share,
    avg(d.confidence) AS avg_confidence, max(d.event_time) AS last_detection
FROM {{landed.detections}} d
LEFT JOIN periods c
    ON c.target_sensor_id = d.sensor_id AND c.event_time <= d.event_time AND d.event_time < c.until
WHERE d.sensor_id IS NOT NULL AND d.event_time IS NOT NULL
GROUP BY d.sensor_id, c.effect
