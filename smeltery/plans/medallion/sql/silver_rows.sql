-- Every row of the Silver tables: its key, its content, its time and its control score.
-- Each table also has one row of nulls, so that an empty one is still listed.
SELECT 'silver' AS layer, table_name, [id] AS row_key,
    to_json(struct_pack(*COLUMNS(* EXCLUDE (
        row_time, update_timestamp, ingest_timestamp, src, op, ts_ms, record_offset, rules
    ))))::VARCHAR || coalesce(rule_names::VARCHAR, '') AS content,
    if(table_name IN ('regions', 'targets', 'users', 'units', 'weapons', 'sensors'),
        update_timestamp, row_time) AS stored_time,
    NULL::DECIMAL(19, 4) AS score
FROM {{input.accepted_rows}}
LEFT JOIN (SELECT 'roe_updates' AS table_name, id, rules AS rule_names
    FROM {{input.silver_roe_updates}}) USING (table_name, id)
UNION ALL
SELECT DISTINCT 'silver', table_name, NULL, NULL, NULL, NULL FROM {{declared_columns}}
