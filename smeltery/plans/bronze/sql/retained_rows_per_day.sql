SELECT table_name, row_time::DATE AS day,
    count(*) FILTER (NOT is_expired) AS kept_rows, count(*) FILTER (is_expired) AS expired_rows
FROM (
    SELECT *, (row_time < TIMESTAMP '2025-03-16 06:00:00' - INTERVAL 30 DAY) IS TRUE AS is_expired
    FROM {{baseline.all_rows}}
)
GROUP BY ALL
