WITH arrivals AS (
    SELECT *,
        max(ts_ms) OVER (PARTITION BY table_name, id ORDER BY record_offset) AS newest_of_row,
        max(ts_ms) OVER (PARTITION BY table_name ORDER BY record_offset) AS newest_of_topic
    FROM {{parsed_records}} WHERE reason IS NULL
)
SELECT table_name, count(*) AS changes,
    count(*) FILTER (op = 'c') AS inserts,
    count(*) FILTER (op = 'r') AS snapshots,
    count(*) FILTER (op = 'u') AS updates,
    count(*) FILTER (op = 'd') AS deletes,
    count(*) - count(DISTINCT record_value) AS redelivered,
    count(*) FILTER (ts_ms < newest_of_row) AS overtaken,
    max(newest_of_topic - ts_ms) AS max_delay_ms
FROM arrivals
GROUP BY ALL
