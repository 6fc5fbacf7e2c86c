WITH per_feed AS (
    SELECT table_name, src,
        min(ingest_timestamp) AS first_stored, max(ingest_timestamp) AS last_stored
    FROM (
        SELECT table_name, src, ingest_timestamp FROM {{landed.all_rows}}
        UNION ALL
        SELECT table_name, src, ingest_timestamp FROM {{changes.all_rows}}
    )
    WHERE ingest_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (epoch_us(max(last_stored) OVER ()) - epoch_us(last_stored)) / 1e6 AS silent_sec,
    silent_sec > 24 * 3600 AS is_stale
FROM per_feed
