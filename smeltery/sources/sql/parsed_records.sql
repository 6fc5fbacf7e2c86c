-- Every record with its envelope taken apart, and why it is not a change (null if it is one).
WITH documents AS (
    SELECT *, CASE WHEN json_valid(record_value) THEN record_value END::JSON AS document
    FROM cdc_records
    LEFT JOIN (SELECT DISTINCT table_name FROM {{declared_columns}})
        ON topic = 'ops.raw.' || table_name
), envelopes AS (
    SELECT *, if(json_type(document, '$.payload') = 'OBJECT', (document -> '$.payload'), document)
        AS envelope
    FROM documents
), parts AS (
    SELECT *,
        envelope ->> '$.op' AS op,
        CASE WHEN json_type(envelope, '$.ts_ms') IN ('BIGINT', 'UBIGINT')
            THEN try_cast((envelope ->> '$.ts_ms') AS BIGINT) END AS ts_ms,
        (envelope -> '$.before') AS before_image,
        if((envelope ->> '$.op') = 'd', (envelope -> '$.before'), (envelope -> '$.after')) AS image
    FROM envelopes
)
SELECT * EXCLUDE (document, envelope), image ->> '$.id' AS id,
    CASE
        WHEN table_name IS NULL THEN 'unknown_topic'
        WHEN record_value IS NULL THEN 'null_value'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN coalesce(op, '') NOT IN ('c', 'r', 'u', 'd') THEN 'bad_op'
        WHEN ts_ms IS NULL THEN 'bad_ts'
        WHEN (image ->> '$.id') IS NULL THEN 'missing_id'
    END AS reason
FROM parts
