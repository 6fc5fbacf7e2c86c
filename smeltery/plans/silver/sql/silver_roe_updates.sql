SELECT id, [lower(trim(rule, ' ')) FOR rule IN json_extract_string(rules, '$[*]')] AS rules,
    event_time, update_timestamp
FROM {{input.accepted_rows}}
WHERE table_name = 'roe_updates'
