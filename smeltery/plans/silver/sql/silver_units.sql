SELECT id, name, domain, unit_type, status, classification, update_timestamp
FROM {{input.accepted_rows}}
WHERE table_name = 'units'
