WITH rule_sets AS (
    SELECT *, lead(event_time, 1, 'infinity') OVER (ORDER BY event_time, id) AS until
    FROM {{silver_roe_updates}} WHERE event_time IS NOT NULL
), under_rule AS (
    SELECT unnest(if(len(rules) > 0, list_distinct(rules), ['(none)'])) AS rule, roe_compliant
    FROM {{landed.engagement_events}} e
    LEFT JOIN rule_sets r ON r.event_time <= e.event_time AND e.event_time < r.until
)
SELECT rule, count(*) AS engagements,
    count(*) FILTER (roe_compliant) AS compliant,
    count(*) FILTER (NOT roe_compliant) AS violations,
    count(*) FILTER (roe_compliant IS NULL) AS unrated,
    violations / nullif(compliant + violations, 0) AS violation_rate
FROM under_rule
GROUP BY rule
