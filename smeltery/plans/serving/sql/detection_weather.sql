SELECT d.id AS detection_id, d.region_id, d.event_time,
    x.id AS weather_id, x.type AS weather_type, x.intensity, x.event_time AS weather_time
FROM {{landed.detections}} d
LEFT JOIN {{weather_periods}} x
    ON x.region_id = d.region_id AND x.event_time <= d.event_time AND d.event_time < x.until
