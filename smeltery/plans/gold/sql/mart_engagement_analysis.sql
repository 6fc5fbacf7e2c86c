SELECT engagement_id, attacker_id, target_id, weapon_id, region_id, result,
    adjusted_hit_probability, impact_factor, classification, timestamp,
    strftime(timestamp, '%Y%m')::INTEGER AS yyyymm
FROM {{input.scored_engagements}}
