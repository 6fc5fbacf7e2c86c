SELECT r.id AS region_id, r.region_name, strength.*, threats.*, alerted.*, supplied.*, engaged.*
FROM {{landed.regions}} r,
LATERAL (
    SELECT count(DISTINCT unit_id) AS armed_units, sum(attacking_strength) AS total_strength
    FROM {{gold_effective_unit_strength}} WHERE region_id = r.id
) strength,
LATERAL (
    SELECT count(*) AS targets, count(*) FILTER (predicted_threat = 'high') AS high_threats
    FROM {{gold_threat_assessment}} WHERE region_id = r.id
) threats,
LATERAL (
    SELECT count(*) AS alerts, count(*) FILTER (command_id IS NULL) AS unanswered_alerts
    FROM {{gold_alerts_with_commands}} WHERE region_id = r.id
) alerted,
LATERAL (
    SELECT count(*) AS supplied_units, count(*) FILTER (resupply_feasibility = 0) AS blocked_units
    FROM {{gold_logistics_readiness}} WHERE region_id = r.id
) supplied,
LATERAL (
    SELECT count(*) AS engagements, count(*) FILTER (result = 'missed') AS misses
    FROM {{gold_engagement_analysis}} WHERE region_id = r.id
) engaged
