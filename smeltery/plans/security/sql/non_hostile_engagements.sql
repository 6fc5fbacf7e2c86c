WITH sightings AS (
    SELECT *, lead(event_time, 1, 'infinity')
        OVER (PARTITION BY target_id ORDER BY event_time, id) AS until
    FROM {{landed.detections}} WHERE event_time IS NOT NULL
)
SELECT e.id AS engagement_id, e.attacker_id, e.target_id, e.event_time, e.result, e.roe_compliant,
    d.id AS detection_id, lower(trim(d.iff_status, ' ')) AS identified_as, d.event_time AS seen_at
FROM {{landed.engagement_events}} e
JOIN sightings d
    ON d.target_id = e.target_id AND d.event_time <= e.event_time AND e.event_time < d.until
WHERE identified_as IN ('friend', 'neutral')
