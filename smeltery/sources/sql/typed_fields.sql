-- Each declared field of each change's image, and of an update's before row, with its typed
-- value spelled as text.
WITH sides AS (
    SELECT *, 'image' AS side, image AS fields FROM {{parsed_records}} WHERE reason IS NULL
    UNION ALL
    SELECT *, 'before', before_image FROM {{parsed_records}}
    WHERE reason IS NULL AND op = 'u' AND json_type(before_image) = 'OBJECT'
), texts AS (
    SELECT table_name, record_offset, op, ts_ms, id, side, column_name, type,
        json_extract_string(fields, '$.' || column_name) AS text
    FROM sides JOIN {{declared_columns}} USING (table_name)
)
SELECT *,
    CASE
        WHEN type = 'string' THEN text
        WHEN type = 'boolean' THEN if(text IN ('true', 'false'), text, NULL)
        WHEN type = 'timestamp' THEN if(
            regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z'),
            strftime(try_cast(rtrim(text, 'Z') AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%fZ'),
            NULL
        )
        WHEN NOT regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') THEN NULL
        WHEN type = 'decimal(19,4)' THEN try_cast(text AS DECIMAL(19, 4))::VARCHAR
        WHEN type = 'decimal(19,8)' THEN try_cast(text AS DECIMAL(19, 8))::VARCHAR
    END AS typed
FROM texts
