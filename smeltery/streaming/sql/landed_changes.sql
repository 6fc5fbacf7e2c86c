SELECT table_name, record_offset, op, ts_ms, id, ingest_timestamp,
    ingest_timestamp::DATE AS ingest_date,
    coalesce(domain, effective_domain, target_domain, impact_domain) AS domain, src
FROM {{changes.all_rows}}
