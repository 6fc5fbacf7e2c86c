WITH responses AS (
    SELECT a.id, d.region_id, a.threat_level,
        (epoch_us(min(c.event_time)) - epoch_us(a.created_at)) / 1e6 AS seconds
    FROM {{current.alerts}} a
    JOIN {{landed.detections}} d ON d.id = a.detection_id
    LEFT JOIN {{current.commands}} c ON c.alert_id = a.id AND c.event_time >= a.created_at
    WHERE a.created_at IS NOT NULL
    GROUP BY a.id, d.region_id, a.threat_level, a.created_at
), sorted AS (
    SELECT region_id, threat_level, count(*) AS alerts, count(seconds) AS answered,
        list(seconds ORDER BY seconds) FILTER (seconds IS NOT NULL) AS ascending
    FROM responses GROUP BY ALL
)
SELECT * EXCLUDE (ascending), ascending[(answered + 1) // 2] AS median_sec,
    ascending[(95 * answered + 99) // 100] AS p95_sec, ascending[answered] AS max_sec
FROM sorted
