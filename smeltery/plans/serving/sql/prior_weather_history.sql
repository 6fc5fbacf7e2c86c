SELECT s.id AS status_id, count(x.id) AS prior_reports,
    count(*) FILTER (x.type = 'fog') AS fog_reports,
    sum(x.precipitation_mm) AS precipitation_sum, max(x.wind_speed_kmh) AS max_wind_kmh
FROM {{landed.unit_status_updates}} s
LEFT JOIN {{landed.weather_events}} x ON x.region_id = s.region_id AND x.event_time <= s.event_time
GROUP BY ALL
