WITH profiles AS (
    SELECT DISTINCT lower(trim(role, ' ')) AS role, label, rank
    FROM {{current.users}} JOIN {{clearances}} ON label = lower(trim(classification, ' '))
)
SELECT p.role, p.label AS clearance, g.alert_id, g.region_id, g.threat_level,
    if(p.role = 'commander', g.command_id, NULL) AS command_id,
    if(p.role = 'commander', g.action, NULL) AS action,
    if(p.role = 'commander', g.user_id, NULL) AS user_id
FROM {{gold_alerts_with_commands}} g
JOIN {{landed.regions}} r ON r.id = g.region_id
JOIN {{clearances}} needed ON needed.label = lower(trim(r.classification, ' '))
JOIN profiles p ON p.rank >= needed.rank
WHERE p.role IN ('commander', 'analyst', 'operator')
