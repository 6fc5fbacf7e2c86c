-- Every supply report whose unit had reported from a known region.
SELECT s.id, s.unit_id, p.region_id, s.supply_level, s.event_time, r.classification,
    try(round(s.supply_level * (
        1 - 0.5 * coalesce(x.intensity, 0) * if(x.type IN ('storm', 'rain'), 1, 0)
            * if(r.terrain_type = 'mountain', 0.7, 1.0)
    ), 4)::DECIMAL(19, 4)) AS projected_supply,
    if(x.wind_speed_kmh > 50 OR x.precipitation_mm > 10, 0, 1) AS resupply_feasibility,
    date_trunc('millisecond', s.event_time) AS timestamp
FROM {{input.supply_status}} s
JOIN {{input.position_periods}} p
    ON p.unit_id = s.unit_id AND p.event_time <= s.event_time AND s.event_time < p.until
JOIN {{input.regions}} r ON r.id = p.region_id
LEFT JOIN {{input.weather_periods}} x
    ON x.region_id = r.id AND x.event_time <= s.event_time AND s.event_time < x.until
