SELECT s.id AS status_id, s.unit_id, s.region_id, s.event_time,
    was.id AS old_weather_id, now.id AS new_weather_id
FROM {{landed.unit_status_updates}} s
LEFT JOIN {{baseline.weather_periods}} was
    ON was.region_id = s.region_id AND was.event_time <= s.event_time AND s.event_time < was.until
LEFT JOIN {{current.weather_periods}} now
    ON now.region_id = s.region_id AND now.event_time <= s.event_time AND s.event_time < now.until
WHERE row(was.id, was.type, was.intensity, was.wind_speed_kmh, was.precipitation_mm)
    IS DISTINCT FROM row(now.id, now.type, now.intensity, now.wind_speed_kmh, now.precipitation_mm)
