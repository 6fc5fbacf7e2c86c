SELECT topic, record_key, record_offset, record_value, count(*) OVER same_key - 1 AS superseded
FROM cdc_records
WHERE record_key IS NOT NULL
WINDOW same_key AS (PARTITION BY topic, record_key)
QUALIFY record_offset = max(record_offset) OVER same_key AND record_value IS NOT NULL
