WITH last_ops AS (
    SELECT DISTINCT ON (table_name, id) table_name, id, op FROM {{parsed_records}}
    WHERE reason IS NULL ORDER BY ts_ms DESC, record_offset DESC
)
SELECT k.table_name, k.id, column_name, parent_table, parent_id AS missing_id,
    (l.op = 'd') IS TRUE AS parent_deleted
FROM {{current.foreign_keys}} k
ANTI JOIN {{current.all_rows}} p ON p.table_name = parent_table AND p.id = parent_id
LEFT JOIN last_ops l ON l.table_name = parent_table AND l.id = parent_id
