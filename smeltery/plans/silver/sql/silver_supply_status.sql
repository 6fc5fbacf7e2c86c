SELECT id, unit_id, region_id, supply_level, event_time
FROM {{input.accepted_rows}}
WHERE table_name = 'supply_status'
