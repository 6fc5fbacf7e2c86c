SELECT unit_id, region_id, projected_supply,
    resupply_feasibility::DECIMAL(19, 4) AS resupply_feasibility, classification, timestamp,
    strftime(timestamp, '%Y%m')::INTEGER AS yyyymm
FROM {{input.scored_supply}}
