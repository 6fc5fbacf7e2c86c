WITH landed AS (SELECT table_name, id FROM {{landed.all_rows}}),
present AS (SELECT table_name, id FROM {{current.all_rows}}),
counted(table_name, kind) AS (
    SELECT table_name, 'file' FROM {{files.all_rows}}
    UNION ALL SELECT table_name, 'landed' FROM landed
    UNION ALL SELECT table_name, 'record' FROM {{parsed_records}}
    UNION ALL SELECT table_name, 'change' FROM {{parsed_records}} WHERE reason IS NULL
    UNION ALL SELECT table_name, 'added' FROM (FROM present EXCEPT FROM landed)
    UNION ALL SELECT table_name, 'removed' FROM (FROM landed EXCEPT FROM present)
    UNION ALL SELECT table_name, 'current' FROM present
)
SELECT table_name,
    count(*) FILTER (kind = 'file') AS file_rows,
    count(*) FILTER (kind = 'landed') AS landed_rows,
    count(*) FILTER (kind = 'record') AS records,
    count(*) FILTER (kind = 'change') AS changes,
    count(*) FILTER (kind = 'added') AS added_rows,
    count(*) FILTER (kind = 'removed') AS removed_rows,
    count(*) FILTER (kind = 'current') AS current_rows
FROM (SELECT DISTINCT table_name FROM {{declared_columns}})
LEFT JOIN counted USING (table_name)
GROUP BY ALL
