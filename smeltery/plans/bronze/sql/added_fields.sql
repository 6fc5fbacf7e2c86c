WITH sent AS (
    SELECT table_name, record_offset, unnest(json_keys(image)) AS column_name,
        unnest(json_extract_string(image, '$.*')) AS field_value
    FROM {{parsed_records}} WHERE reason IS NULL
), added AS (
    SELECT DISTINCT table_name, column_name
    FROM sent ANTI JOIN {{declared_columns}} USING (table_name, column_name)
)
SELECT table_name, column_name, id, field_value
FROM added
JOIN {{current.all_rows}} USING (table_name)
LEFT JOIN sent USING (table_name, column_name, record_offset)
