-- Every detection whose target exists.
WITH interference AS (
    SELECT *, lead(event_time, 1, 'infinity')
        OVER (PARTITION BY target_sensor_id ORDER BY event_time, id) AS until
    FROM {{input.cyber_ew_events}} WHERE event_time IS NOT NULL
), observed AS (
    SELECT d.id, d.target_id, d.region_id, d.event_time, d.speed_kmh, t.iff_status,
        t.classification,
        try(d.confidence * (
            1 - 0.3 * coalesce(x.intensity, 0) * if(x.type IN ('fog', 'storm'), 1, 0)
              - 0.5 * if(c.effect = 'jammed', 1, 0)
        )) AS trust,
        pow(sin(radians((p.lat - d.lat)::DOUBLE) / 2), 2)
            + cos(radians(d.lat::DOUBLE)) * cos(radians(p.lat::DOUBLE))
            * pow(sin(radians((p.lon - d.lon)::DOUBLE) / 2), 2) AS haversine
    FROM {{input.detections}} d
    JOIN {{input.targets}} t ON t.id = d.target_id
    LEFT JOIN {{input.sensors}} s ON s.id = d.sensor_id
    LEFT JOIN {{input.units}} u ON u.id = s.unit_id
    LEFT JOIN {{input.last_positions}} p ON p.unit_id = u.id
    LEFT JOIN {{input.weather_periods}} x
        ON x.region_id = d.region_id AND x.event_time <= d.event_time AND d.event_time < x.until
    LEFT JOIN interference c ON c.target_sensor_id = d.sensor_id
        AND c.event_time <= d.event_time AND d.event_time < c.until
)
SELECT *,
    try(round(trust, 4)::DECIMAL(19, 4)) AS adjusted_confidence,
    if((speed_kmh > 500 OR iff_status = 'foe') AND trust > 0.8, 'high', 'medium')
        AS predicted_threat,
    if(haversine IS NULL, NULL, 2 * 6371 * asin(sqrt(least(abs(haversine), 1)))) AS measured_km,
    coalesce(measured_km, 1e9) AS distance_km,
    coalesce(if(speed_kmh > 0, 3600 * measured_km / speed_kmh, NULL), 1e9) AS response_time_sec,
    date_trunc('millisecond', event_time) AS timestamp
FROM observed
