WITH states AS (
    SELECT DISTINCT ON (id, ts_ms) id, ts_ms, op, status FROM {{changes.alerts}}
    ORDER BY record_offset DESC
), turns AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY id ORDER BY ts_ms)
    QUALIFY op = 'd' OR lag(op, 1, 'd') OVER in_time = 'd'
        OR status IS DISTINCT FROM lag(status) OVER in_time
)
SELECT id AS alert_id, (count(*) FILTER (op <> 'd') OVER in_time)::INTEGER AS version, status,
    epoch_ms(ts_ms) AS valid_from,
    epoch_ms(lead(ts_ms) OVER in_time) AS valid_to,
    lead(op, 1, '') OVER in_time = 'd' AS ended_by_delete
FROM turns
WINDOW in_time AS (PARTITION BY id ORDER BY ts_ms)
QUALIFY op <> 'd'
