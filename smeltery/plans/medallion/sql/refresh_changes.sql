SELECT layer, table_name,
    count(*) FILTER (was.content IS NULL AND now.content IS NOT NULL) AS inserted,
    count(*) FILTER (was.content <> now.content) AS updated,
    count(*) FILTER (was.content IS NOT NULL AND now.content IS NULL) AS deleted,
    count(*) FILTER (was.content = now.content) AS unchanged
FROM (FROM {{baseline.silver_rows}} UNION ALL FROM {{baseline_silver.gold_rows}}) was
FULL JOIN (FROM {{current.silver_rows}} UNION ALL FROM {{current_silver.gold_rows}}) now
    USING (layer, table_name, row_key)
GROUP BY ALL
