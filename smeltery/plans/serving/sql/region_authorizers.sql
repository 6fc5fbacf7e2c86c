SELECT d.region_id, c.user_id, u.username, u.classification AS clearance, count(*) AS commands,
    count(DISTINCT a.id) AS alerts, max(c.event_time) AS last_command
FROM {{current.commands}} c
JOIN {{current.alerts}} a ON a.id = c.alert_id
JOIN {{landed.detections}} d ON d.id = a.detection_id
JOIN {{current.users}} u ON u.id = c.user_id
WHERE u.role = 'commander' AND d.region_id IS NOT NULL
GROUP BY ALL
