SELECT engagement_id, attacker_id, target_id, weapon_id, region_id, result,
    adjusted_hit_probability, impact_factor, timestamp AS event_time
FROM {{input.scored_engagements}}
