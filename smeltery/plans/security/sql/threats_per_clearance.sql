SELECT reader.label AS clearance, g.target_id, g.region_id, needed.label AS required,
    g.predicted_threat, g.adjusted_confidence, g.event_time
FROM {{gold_threat_assessment}} g
JOIN {{landed.targets}} t ON t.id = g.target_id
JOIN {{landed.regions}} r ON r.id = g.region_id
JOIN {{clearances}} of_target ON of_target.label = lower(trim(t.classification, ' '))
JOIN {{clearances}} of_region ON of_region.label = lower(trim(r.classification, ' '))
JOIN {{clearances}} needed ON needed.rank = greatest(of_target.rank, of_region.rank)
JOIN {{clearances}} reader ON reader.rank >= needed.rank
