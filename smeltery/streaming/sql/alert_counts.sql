SELECT status, threat_level, count(*) AS alerts,
    min(created_at) AS oldest, max(created_at) AS newest
FROM {{current.alerts}}
GROUP BY ALL
