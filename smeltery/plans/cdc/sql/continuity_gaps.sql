WITH images AS (
    SELECT table_name, id, record_offset, ts_ms, op,
        list(typed ORDER BY column_name) FILTER (side = 'before') AS old_row,
        list(typed ORDER BY column_name) FILTER (side = 'image') AS image
    FROM {{typed_fields}} GROUP BY ALL
), steps AS (
    SELECT table_name, id, min(record_offset) AS record_offset, ts_ms, op,
        if(op = 'd', image, old_row) AS expects, if(op = 'd', NULL, image) AS leaves
    FROM images GROUP BY ALL
), judged AS (
    SELECT table_name, id, record_offset, ts_ms, op, expects, was_landed,
        max(ts_ms) OVER (
            PARTITION BY table_name, id ORDER BY ts_ms
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS earlier_ms,
        CASE
            WHEN lag(op) OVER in_order IS NULL THEN if(was_landed, NULL, 'never_created')
            WHEN lag(op) OVER in_order = 'd' THEN 'already_deleted'
            WHEN expects IS NOT NULL AND expects IS DISTINCT FROM lag(leaves) OVER in_order
                THEN 'before_differs'
        END AS gap
    FROM steps
    LEFT JOIN (SELECT table_name, id, true AS was_landed FROM {{landed.all_rows}})
        USING (table_name, id)
    WINDOW in_order AS (PARTITION BY table_name, id ORDER BY ts_ms, record_offset)
)
SELECT table_name, id, record_offset, ts_ms, op, gap
FROM judged j
WHERE op IN ('u', 'd') AND gap IS NOT NULL AND (earlier_ms IS NOT NULL OR was_landed IS NULL)
    AND NOT EXISTS (
        FROM steps s
        WHERE s.table_name = j.table_name AND s.id = j.id AND s.record_offset <> j.record_offset
            AND s.ts_ms IN (j.ts_ms, j.earlier_ms)
            AND j.expects IS NOT NULL AND s.leaves IS NOT DISTINCT FROM j.expects
    )
