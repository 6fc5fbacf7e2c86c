SELECT e.id AS engagement_id, s.region_id, count(*) AS reports,
    min(s.event_time) AS first_report, max(s.event_time) AS last_report
FROM {{landed.engagement_events}} e
JOIN {{landed.unit_status_updates}} s ON s.unit_id = e.attacker_id AND s.event_time <= e.event_time
WHERE s.region_id IS NOT NULL
GROUP BY ALL
