WITH RECURSIVE points AS (
    SELECT target_id, radians(lat::DOUBLE) AS phi, radians(lon::DOUBLE) AS lam,
        epoch_us(event_time) AS micros
    FROM {{landed.detections}}
    WHERE target_id IS NOT NULL AND event_time IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
), links AS (
    SELECT a.target_id, b.target_id AS partner
    FROM (SELECT *, micros // 60000000 + unnest([-1, 0, 1]) AS near_minute FROM points) a
    JOIN points b ON b.micros // 60000000 = near_minute AND abs(a.micros - b.micros) <= 60000000
    WHERE a.target_id <> b.target_id AND 1 >= 2 * 6371 * asin(sqrt(least(1,
        pow(sin((a.phi - b.phi) / 2), 2)
        + cos(a.phi) * cos(b.phi) * pow(sin((a.lam - b.lam) / 2), 2)
    )))
    GROUP BY ALL
    HAVING count(*) >= 2
), reached AS (
    SELECT DISTINCT target_id, target_id AS origin FROM points
    UNION
    SELECT partner, origin FROM reached JOIN links USING (target_id) WHERE origin < partner
)
SELECT target_id, min(origin) AS track_id, count(*) OVER (PARTITION BY min(origin)) AS track_size
FROM reached
GROUP BY target_id
