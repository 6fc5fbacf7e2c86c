SELECT unit_id, weapon_id, region_id, effective_range_km, adjusted_hit_probability,
    attacking_strength, terrain_factor, status, classification, timestamp,
    strftime(timestamp, '%Y%m')::INTEGER AS yyyymm
FROM {{input.scored_weapons}}
