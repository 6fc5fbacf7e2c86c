SELECT g.region_id, g.target_id, r.region_name, t.target_id AS designator, t.target_type,
    g.iff_status, g.predicted_threat, g.adjusted_confidence, g.event_time,
    (row_number() OVER (
        PARTITION BY g.region_id ORDER BY g.event_time DESC NULLS LAST, g.target_id
    ))::INTEGER AS position
FROM {{gold_threat_assessment}} g
JOIN {{landed.regions}} r ON r.id = g.region_id
JOIN {{landed.targets}} t ON t.id = g.target_id
WHERE g.iff_status = 'foe' OR g.predicted_threat = 'high'
