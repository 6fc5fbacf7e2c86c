-- The cleaned rows of all tables that fail no check.
SELECT * REPLACE (
        lower(trim(terrain_type, ' ')) AS terrain_type,
        lower(trim(classification, ' ')) AS classification,
        lower(trim(target_type, ' ')) AS target_type,
        lower(trim(estimated_intent, ' ')) AS estimated_intent,
        lower(trim(domain, ' ')) AS domain,
        lower(trim(effective_domain, ' ')) AS effective_domain,
        lower(trim(target_domain, ' ')) AS target_domain,
        lower(trim(impact_domain, ' ')) AS impact_domain,
        lower(trim(threat_level, ' ')) AS threat_level,
        lower(trim(level, ' ')) AS level,
        lower(trim(iff_status, ' ')) AS iff_status,
        lower(trim(role, ' ')) AS role,
        lower(trim(status, ' ')) AS status,
        lower(trim(effect, ' ')) AS effect,
        lower(trim(result, ' ')) AS result,
        if(table_name = 'weather_events', lower(trim(type, ' ')), type) AS type,
        if(table_name = 'units', regexp_replace(trim(name, ' '), ' +', ' ', 'g'), name) AS name,
        regexp_replace(trim(unit_type, ' '), ' +', ' ', 'g') AS unit_type,
        trim(sensor_type, ' ') AS sensor_type,
        ((heading_deg % 360 + 360) % 360)::DECIMAL(19, 4) AS heading_deg,
        coalesce(msg, '') AS msg
    ),
    if(table_name IN ('users', 'roe_updates', 'alerts', 'commands'), epoch_ms(ts_ms),
        ingest_timestamp) AS update_timestamp
FROM {{input.all_rows}} ANTI JOIN {{input.failed_checks}} USING (table_name, id)
