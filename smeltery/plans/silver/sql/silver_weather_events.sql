SELECT id, region_id, type, intensity, wind_speed_kmh, precipitation_mm, event_time
FROM {{input.accepted_rows}}
WHERE table_name = 'weather_events'
