-- Every high or critical alert whose detection exists, with each of its commands.
SELECT a.id AS alert_id, a.detection_id, d.target_id, d.region_id, a.threat_level, a.status, a.msg,
    c.id AS issued_id, c.event_time AS issued_at, u.id AS user_id, u.classification,
    if(u.role = 'commander', c.id, NULL) AS command_id,
    if(u.role = 'commander', c.action, NULL) AS action,
    date_trunc('millisecond', greatest(a.created_at, c.event_time)) AS timestamp
FROM {{input.alerts}} a
JOIN {{input.detections}} d ON d.id = a.detection_id
LEFT JOIN {{input.commands}} c ON c.alert_id = a.id
LEFT JOIN {{input.users}} u ON u.id = c.user_id
WHERE a.threat_level IN ('high', 'critical')
