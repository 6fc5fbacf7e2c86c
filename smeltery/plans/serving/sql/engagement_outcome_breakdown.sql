SELECT region_id, result, count(*) AS engagements,
    count(*) / sum(count(*)) OVER (PARTITION BY region_id) AS share,
    avg(adjusted_hit_probability) AS avg_hit_probability, avg(impact_factor) AS avg_impact_factor,
    last(engagement_id ORDER BY event_time, engagement_id) AS last_engagement_id
FROM {{gold_engagement_analysis}}
GROUP BY region_id, result
