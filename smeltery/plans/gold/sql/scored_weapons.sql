-- Every status report with every weapon of its unit.
WITH paired AS (
    SELECT s.*, u.classification, w.id AS weapon_id, w.range_km, w.hit_probability,
        CASE r.terrain_type WHEN 'mountain' THEN 0.8 WHEN 'swamp' THEN 0.7 ELSE 1.0 END AS terrain,
        1 - 0.001 * coalesce(x.wind_speed_kmh, 0) AS wind,
        1 - 0.15 * coalesce(x.precipitation_mm, 0)
          - 0.2 * coalesce(x.intensity, 0) * if(x.type = 'fog', 1, 0) AS accuracy
    FROM {{input.unit_status_updates}} s
    JOIN {{input.units}} u ON u.id = s.unit_id
    JOIN {{input.regions}} r ON r.id = s.region_id
    JOIN {{input.weapons}} w ON w.unit_id = s.unit_id
    LEFT JOIN {{input.weather_periods}} x
        ON x.region_id = s.region_id AND x.event_time <= s.event_time AND s.event_time < x.until
)
SELECT *,
    terrain::DECIMAL(19, 4) AS terrain_factor,
    try(round(range_km * terrain * wind, 4)::DECIMAL(19, 4)) AS effective_range_km,
    try(round(hit_probability * accuracy, 4)::DECIMAL(19, 4)) AS adjusted_hit_probability,
    try(round(hit_probability * coalesce(health_percent, 0) * accuracy * 0.01, 4)::DECIMAL(19, 4))
        AS attacking_strength,
    date_trunc('millisecond', event_time) AS timestamp
FROM paired
