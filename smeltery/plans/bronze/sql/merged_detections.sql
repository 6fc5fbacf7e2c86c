SELECT * EXCLUDE (op, ts_ms, record_offset),
    CASE
        WHEN op IS NULL THEN 'kept'
        WHEN id IN (SELECT id FROM {{landed.detections}}) THEN 'updated'
        ELSE 'inserted'
    END AS merge_action
FROM {{current.detections}}
