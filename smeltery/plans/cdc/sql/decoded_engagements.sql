SELECT record_offset, op, epoch_ms(ts_ms) AS changed_at, op = 'd' AS is_delete,
    * EXCLUDE (record_offset, op, ts_ms)
FROM {{changes.engagement_events}}
