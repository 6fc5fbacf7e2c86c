-- Every engagement with a known weapon whose attacker had reported from a known region.
WITH interference AS (
    SELECT c.*, s.unit_id, lead(c.event_time, 1, 'infinity')
        OVER (PARTITION BY s.unit_id ORDER BY c.event_time, c.id) AS until
    FROM {{input.cyber_ew_events}} c JOIN {{input.sensors}} s ON s.id = c.target_sensor_id
    WHERE c.event_time IS NOT NULL
), placed AS (
    SELECT e.*, p.region_id, r.classification, w.hit_probability, x.intensity,
        x.id AS weather_id, c.id AS cyber_event_id,
        if(x.type = 'fog', 1, 0) AS fog,
        if(c.effect = 'jammed', 1, 0) AS jammed,
        if(r.terrain_type = 'mountain', 1, 0) AS mountain
    FROM {{input.engagement_events}} e
    JOIN {{input.weapons}} w ON w.id = e.weapon_id
    JOIN {{input.position_periods}} p
        ON p.unit_id = e.attacker_id AND p.event_time <= e.event_time AND e.event_time < p.until
    JOIN {{input.regions}} r ON r.id = p.region_id
    LEFT JOIN {{input.weather_periods}} x
        ON x.region_id = r.id AND x.event_time <= e.event_time AND e.event_time < x.until
    LEFT JOIN interference c
        ON c.unit_id = e.attacker_id AND c.event_time <= e.event_time AND e.event_time < c.until
)
SELECT *, id AS engagement_id,
    try(round(hit_probability * (1 - 0.2 * coalesce(intensity, 0) * fog - 0.3 * jammed), 4)
        ::DECIMAL(19, 4)) AS adjusted_hit_probability,
    ((1 - 0.2 * fog - 0.3 * jammed) * (1 - 0.2 * mountain))::DECIMAL(19, 4) AS impact_factor,
    date_trunc('millisecond', event_time) AS timestamp
FROM placed
