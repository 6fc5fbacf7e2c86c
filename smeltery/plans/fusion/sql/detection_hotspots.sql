WITH RECURSIVE dense AS (
    SELECT [floor(20 * lat)::INTEGER, floor(20 * if(lon = 180, -180, lon))::INTEGER] AS cell,
        count(*) AS detections
    FROM {{landed.detections}}
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
    GROUP BY cell
    QUALIFY count(*) * count(*) OVER () >= sum(count(*)) OVER ()
), touching AS (
    SELECT a.cell, b.cell AS neighbour
    FROM dense a JOIN dense b ON b.cell[1] BETWEEN a.cell[1] - 1 AND a.cell[1] + 1
    WHERE abs(a.cell[2] - b.cell[2]) IN (0, 1, 7199)
), reached AS (
    SELECT cell, cell AS origin FROM dense
    UNION
    SELECT neighbour, origin FROM reached JOIN touching USING (cell) WHERE origin < neighbour
), named AS (
    SELECT cell, min(origin) AS hotspot FROM reached GROUP BY cell
)
SELECT cell[1] AS cell_y, cell[2] AS cell_x, detections,
    hotspot[1] AS hotspot_y, hotspot[2] AS hotspot_x,
    count(*) OVER (PARTITION BY hotspot) AS hotspot_cells,
    (sum(detections) OVER (PARTITION BY hotspot))::BIGINT AS hotspot_detections
FROM dense JOIN named USING (cell)
