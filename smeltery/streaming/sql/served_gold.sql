-- The number of versions is left out, since it depends on how the stream is batched.
SELECT table_name, unit_id, region_id, weapon_id, target_id, alert_id, engagement_id,
    terrain_factor, effective_range_km, adjusted_hit_probability, attacking_strength,
    iff_status, adjusted_confidence, predicted_threat, distance_km, response_time_sec,
    detection_id, threat_level, command_id, action, user_id,
    supply_level, projected_supply, resupply_feasibility, attacker_id, result, impact_factor,
    epoch_ms(event_time) AS event_timestamp
FROM {{current.stacked_gold}}
WHERE (
    event_timestamp + 30 * 86400000::BIGINT
    < (SELECT max(ts_ms) FROM {{parsed_records}} WHERE reason IS NULL)
) IS NOT TRUE
