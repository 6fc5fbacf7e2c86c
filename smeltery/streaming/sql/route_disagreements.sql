WITH live AS (
    SELECT table_name, row_key, to_json(g) AS content FROM {{current.stacked_gold}} g
), batch AS (
    SELECT table_name, row_key, to_json(g) AS content FROM {{current_silver.stacked_gold}} g
), fields AS (
    SELECT table_name, row_key, unnest(json_keys(live.content)) AS name,
        unnest(json_extract_string(live.content, '$.*')) AS one,
        unnest(json_extract_string(batch.content, '$.*')) AS other
    FROM live JOIN batch USING (table_name, row_key)
), verdicts AS (
    SELECT table_name, row_key, 'differs' AS verdict,
        string_agg(name, ',' ORDER BY name) AS differing_columns
    FROM fields
    WHERE one IS DISTINCT FROM other AND (
        name IN ('distance_km', 'response_time_sec')
        AND abs(try_cast(one AS DOUBLE) - try_cast(other AS DOUBLE))
            <= 1e-6 * greatest(try_cast(one AS DOUBLE), try_cast(other AS DOUBLE))
    ) IS NOT TRUE
    GROUP BY table_name, row_key
    UNION ALL
    SELECT table_name, row_key, 'live_only', NULL
    FROM live ANTI JOIN batch USING (table_name, row_key)
    UNION ALL
    SELECT table_name, row_key, 'batch_only', NULL
    FROM batch ANTI JOIN live USING (table_name, row_key)
)
SELECT table_name, row_key[1] AS unit_id, row_key[2] AS region_id, row_key[3] AS weapon_id,
    row_key[4] AS target_id, row_key[5] AS alert_id, row_key[6] AS engagement_id,
    verdict, differing_columns
FROM verdicts
