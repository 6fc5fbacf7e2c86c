SELECT table_name, record_offset, column_name, later.id, later.ts_ms,
    earlier.typed AS old_value, later.typed AS new_value
FROM {{typed_fields}} earlier
JOIN {{typed_fields}} later USING (table_name, record_offset, column_name)
WHERE earlier.side = 'before' AND later.side = 'image'
    AND earlier.typed IS DISTINCT FROM later.typed
