SELECT target_id, region_id, min(distance_km) AS min_distance_km, count(*) AS detections,
    count(measured_km) AS measured
FROM {{scored_detections}}
WHERE region_id IS NOT NULL
GROUP BY ALL
