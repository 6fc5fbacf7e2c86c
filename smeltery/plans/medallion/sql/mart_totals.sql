SELECT table_name, yyyymm, region_id, count(*) AS row_count,
    min(stored_time) AS first_time, max(stored_time) AS last_time, sum(score) AS score_sum
FROM (
    SELECT 'effective_unit_strength', yyyymm, region_id, timestamp, attacking_strength
    FROM {{current_silver.mart_effective_unit_strength}}
    UNION ALL
    SELECT 'threat_assessment', yyyymm, region_id, timestamp, adjusted_confidence
    FROM {{current_silver.mart_threat_assessment}}
    UNION ALL
    SELECT 'alerts_with_commands', yyyymm, region_id, timestamp, NULL
    FROM {{current_silver.mart_alerts_with_commands}}
    UNION ALL
    SELECT 'logistics_readiness', yyyymm, region_id, timestamp, projected_supply
    FROM {{current_silver.mart_logistics_readiness}}
    UNION ALL
    SELECT 'engagement_analysis', yyyymm, region_id, timestamp, adjusted_hit_probability
    FROM {{current_silver.mart_engagement_analysis}}
) marts(table_name, yyyymm, region_id, stored_time, score)
GROUP BY ALL
