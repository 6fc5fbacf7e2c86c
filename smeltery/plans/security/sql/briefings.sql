WITH profiles AS (
    SELECT DISTINCT lower(trim(role, ' ')) AS role, label AS clearance, rank
    FROM {{input.users}} JOIN {{clearances}} ON label = lower(trim(classification, ' '))
    WHERE lower(trim(role, ' ')) IN ('commander', 'analyst', 'operator')
), labelled AS (
    SELECT table_name AS kind, id, region_name, rank
    FROM {{input.all_rows}} JOIN {{clearances}} ON label = lower(trim(classification, ' '))
), ranked AS (
    SELECT g.*, a.status IN ('active', 'acknowledged') AS is_open,
        greatest(r.rank, u.rank, t.rank) AS rank
    FROM {{input.stacked_gold}} g
    JOIN labelled r ON r.kind = 'regions' AND r.id = g.region_id
    LEFT JOIN labelled u ON u.kind = 'units' AND u.id = coalesce(g.unit_id, g.attacker_id)
    LEFT JOIN labelled t ON t.kind = 'targets' AND t.id = g.target_id
    LEFT JOIN {{input.alerts}} a ON a.id = g.alert_id
    WHERE (u.id IS NOT NULL OR table_name IN ('threat_assessment', 'alerts_with_commands'))
        AND (t.id IS NOT NULL OR table_name NOT IN ('threat_assessment', 'engagement_analysis'))
)
SELECT p.role, p.clearance, r.id AS region_id, r.region_name,
    count(*) FILTER (iff_status = 'foe' OR predicted_threat = 'high') AS hostile_targets,
    sum(attacking_strength) AS total_strength,
    count(*) FILTER (is_open) AS open_alerts,
    if(p.role = 'commander', count(command_id) FILTER (is_open), NULL) AS answered_alerts,
    count(*) FILTER (resupply_feasibility = 0) AS blocked_units,
    count(*) FILTER (result = 'missed') AS misses
FROM profiles p
JOIN labelled r ON r.kind = 'regions' AND r.rank <= p.rank
LEFT JOIN ranked g ON g.region_id = r.id AND g.rank <= p.rank
GROUP BY p.role, p.clearance, r.id, r.region_name
