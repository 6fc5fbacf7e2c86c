SELECT DISTINCT ON (unit_id, region_id)
    unit_id, region_id, supply_level, projected_supply, resupply_feasibility,
    timestamp AS event_time
FROM {{input.scored_supply}} s
ORDER BY s.event_time DESC, id DESC
