SELECT id, target_id, target_type, domain, estimated_intent, threat_level, iff_status,
    classification, update_timestamp
FROM {{input.accepted_rows}}
WHERE table_name = 'targets'
