-- The five Gold tables as one, with null for the columns that a table lacks. row_key holds
-- unit_id, region_id, weapon_id, target_id, alert_id and engagement_id where they are in the key.
SELECT 'effective_unit_strength' AS table_name,
    [unit_id, region_id, weapon_id, NULL, NULL, NULL] AS row_key, *
FROM {{input.gold_effective_unit_strength}}
UNION ALL BY NAME
SELECT 'threat_assessment' AS table_name,
    [NULL, region_id, NULL, target_id, NULL, NULL] AS row_key, *
FROM {{input.gold_threat_assessment}}
UNION ALL BY NAME
SELECT 'alerts_with_commands' AS table_name, [NULL, NULL, NULL, NULL, alert_id, NULL] AS row_key, *
FROM {{input.gold_alerts_with_commands}}
UNION ALL BY NAME
SELECT 'logistics_readiness' AS table_name,
    [unit_id, region_id, NULL, NULL, NULL, NULL] AS row_key, *
FROM {{input.gold_logistics_readiness}}
UNION ALL BY NAME
SELECT 'engagement_analysis' AS table_name,
    [NULL, NULL, NULL, NULL, NULL, engagement_id] AS row_key, *
FROM {{input.gold_engagement_analysis}}
