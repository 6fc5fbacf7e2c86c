SELECT id, unit_id, name, type, effective_domain, range_km, hit_probability, speed_kmh,
    update_timestamp
FROM {{input.accepted_rows}}
WHERE table_name = 'weapons'
