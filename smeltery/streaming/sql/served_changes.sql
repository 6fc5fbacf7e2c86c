SELECT table_name, record_offset, id,
    epoch_ms(date_trunc('millisecond', row_time)) AS time_ms,
    epoch_ms(date_trunc('millisecond', ingest_timestamp)) AS ingest_ms, src
FROM {{changes.all_rows}}
QUALIFY op <> 'd' AND (time_ms < max(ts_ms) OVER () - 30 * 86400000::BIGINT) IS NOT TRUE
