SELECT DISTINCT ON (unit_id, region_id, weapon_id)
    unit_id, region_id, weapon_id, terrain_factor, effective_range_km, adjusted_hit_probability,
    attacking_strength, timestamp AS event_time
FROM {{input.scored_weapons}} s
ORDER BY s.event_time DESC NULLS LAST, id DESC
