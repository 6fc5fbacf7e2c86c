WITH pairs AS (
    SELECT r.id AS near_region, d.*, 2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians((lat - lat_center)::DOUBLE) / 2), 2)
        + cos(radians(lat::DOUBLE)) * cos(radians(lat_center::DOUBLE))
        * pow(sin(radians((lon - lon_center)::DOUBLE) / 2), 2)
    ))) AS km
    FROM {{landed.detections}} d
    JOIN {{landed.regions}} r ON lat BETWEEN lat_center - 1 AND lat_center + 1
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND abs(lat_center) <= 90 AND abs(lon_center) <= 180
)
SELECT near_region AS region_id, event_time::DATE AS day, count(*) AS detections,
    count(*) FILTER (pairs.region_id IS DISTINCT FROM near_region) AS filed_elsewhere,
    count(DISTINCT target_id) AS targets, min(km) AS nearest_km
FROM pairs
WHERE km <= 50 AND event_time IS NOT NULL
GROUP BY ALL
