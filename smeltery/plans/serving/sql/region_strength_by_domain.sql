SELECT g.region_id, u.domain, r.region_name, count(DISTINCT g.unit_id) AS units,
    count(*) AS weapons, sum(attacking_strength) AS total_strength,
    avg(attacking_strength) AS avg_strength, max(effective_range_km) AS max_range_km
FROM {{gold_effective_unit_strength}} g
JOIN {{landed.units}} u ON u.id = g.unit_id
JOIN {{landed.regions}} r ON r.id = g.region_id
GROUP BY ALL
