-- Every failed check. A rejection spreads from a row to the rows that refer to it.
WITH RECURSIVE duplicates AS (
    SELECT table_name, id, if(table_name = 'users', 'username', 'target_id'), 'duplicate'
    FROM {{input.all_rows}} ANTI JOIN {{input.failed_value_checks}} USING (table_name, id)
    WHERE table_name IN ('targets', 'users') AND coalesce(username, target_id) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY username, target_id ORDER BY ingest_timestamp NULLS LAST, id
    ) > 1
), orphans AS (
    SELECT k.table_name, k.id, column_name, 'parent_absent' FROM {{input.foreign_keys}} k
    ANTI JOIN {{input.all_rows}} p ON p.table_name = parent_table AND p.id = parent_id
), failures AS (
    (FROM {{input.failed_value_checks}} UNION ALL FROM duplicates UNION ALL FROM orphans)
    UNION
    SELECT k.table_name, k.id, k.column_name, 'parent_rejected'
    FROM {{input.foreign_keys}} k
    JOIN failures f ON f.table_name = parent_table AND f.id = parent_id
)
SELECT * FROM failures
