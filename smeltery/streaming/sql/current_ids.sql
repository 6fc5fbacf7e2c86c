SELECT table_name, id, op AS last_op, ts_ms AS last_ts_ms, record_offset AS last_offset,
    ingest_timestamp, src
FROM {{current.all_rows}}
