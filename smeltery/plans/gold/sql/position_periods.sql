-- Each status report holds from its own time until its unit's next one.
SELECT *,
    lead(event_time, 1, 'infinity') OVER (PARTITION BY unit_id ORDER BY event_time, id) AS until
FROM {{input.unit_status_updates}}
WHERE event_time IS NOT NULL
