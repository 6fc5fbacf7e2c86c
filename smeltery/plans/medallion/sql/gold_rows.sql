-- Every row of the Gold tables, in the same form as silver_rows.
SELECT 'gold' AS layer, *
FROM (
    SELECT 'effective_unit_strength', [unit_id, region_id, weapon_id], g::VARCHAR, event_time,
        attacking_strength
    FROM {{input.gold_effective_unit_strength}} g
    UNION ALL
    SELECT 'threat_assessment', [target_id, region_id], g::VARCHAR, event_time, adjusted_confidence
    FROM {{input.gold_threat_assessment}} g
    UNION ALL
    SELECT 'alerts_with_commands', [alert_id], g::VARCHAR, event_time, NULL
    FROM {{input.gold_alerts_with_commands}} g
    UNION ALL
    SELECT 'logistics_readiness', [unit_id, region_id], g::VARCHAR, event_time, projected_supply
    FROM {{input.gold_logistics_readiness}} g
    UNION ALL
    SELECT 'engagement_analysis', [engagement_id], g::VARCHAR, event_time, adjusted_hit_probability
    FROM {{input.gold_engagement_analysis}} g
    UNION ALL
    SELECT unnest([
        'effective_unit_strength', 'threat_assessment', 'alerts_with_commands',
        'logistics_readiness', 'engagement_analysis'
    ]), NULL, NULL, NULL, NULL
) stored(table_name, row_key, content, stored_time, score)
