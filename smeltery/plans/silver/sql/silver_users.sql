SELECT id, username, role, classification, update_timestamp
FROM {{input.accepted_rows}}
WHERE table_name = 'users'
