SELECT id, unit_id, sensor_type, range_km, status, update_timestamp
FROM {{input.accepted_rows}}
WHERE table_name = 'sensors'
