SELECT g.alert_id, g.region_id, r.region_name,
    (row_number() OVER (
        PARTITION BY g.region_id
        ORDER BY g.threat_level = 'critical' DESC, g.event_time DESC NULLS LAST, g.alert_id
    ))::INTEGER AS position,
    g.threat_level, a.status, a.msg, g.action, g.command_id IS NOT NULL AS answered, g.event_time
FROM {{gold_alerts_with_commands}} g
JOIN {{landed.regions}} r ON r.id = g.region_id
JOIN {{current.alerts}} a ON a.id = g.alert_id
WHERE a.status IN ('active', 'acknowledged')
