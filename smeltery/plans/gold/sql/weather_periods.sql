-- Each weather report holds from its own time until the next one in its region.
SELECT *,
    lead(event_time, 1, 'infinity') OVER (PARTITION BY region_id ORDER BY event_time, id) AS until
FROM {{input.weather_events}}
WHERE event_time IS NOT NULL
