SELECT id, attacker_id, target_id, weapon_id, hit, result, roe_compliant, event_time
FROM {{input.accepted_rows}}
WHERE table_name = 'engagement_events'
