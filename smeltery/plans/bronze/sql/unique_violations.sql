SELECT table_name, column_name, shared_value,
    count(*) AS holders, min(id) AS first_id, max(id) AS last_id
FROM (
    SELECT 'targets', 'target_id', target_id, id FROM {{current.targets}}
    UNION ALL
    SELECT 'users', 'username', username, id FROM {{current.users}}
) held(table_name, column_name, shared_value, id)
WHERE shared_value IS NOT NULL
GROUP BY ALL
HAVING holders > 1
