SELECT topic, record_offset, reason, record_key, record_value
FROM {{parsed_records}}
WHERE reason IS NOT NULL
