WITH present AS (
    SELECT table_name, record_offset, unnest(json_keys(image)) AS field, true AS is_present
    FROM {{parsed_records}} WHERE reason IS NULL
), declared AS (
    SELECT table_name, record_offset, column_name AS field, type, text, typed
    FROM {{typed_fields}} WHERE side = 'image'
), judged AS (
    SELECT *,
        CASE
            WHEN type IS NULL THEN 'undeclared'
            WHEN is_present IS NULL THEN 'absent'
            WHEN text IS NOT NULL AND typed IS NULL THEN 'unreadable'
        END AS kind
    FROM present FULL JOIN declared USING (table_name, record_offset, field)
)
SELECT table_name, field, kind, count(*) AS records,
    min(record_offset) AS first_offset, max(record_offset) AS last_offset
FROM judged
WHERE kind IS NOT NULL
GROUP BY ALL
