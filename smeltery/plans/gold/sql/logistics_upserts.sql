SELECT unit_id, region_id,
    CASE WHEN was.unit_id IS NULL THEN 'insert' WHEN now.unit_id IS NULL THEN 'delete'
        ELSE 'update' END AS change,
    json_object('unit_id', unit_id, 'region_id', region_id)::VARCHAR AS record_key,
    '{"unit_id":' || to_json(now.unit_id) || ',"region_id":' || to_json(now.region_id)
        || ',"supply_level":' || coalesce(now.supply_level::VARCHAR, 'null')
        || ',"projected_supply":' || coalesce(now.projected_supply::VARCHAR, 'null')
        || ',"resupply_feasibility":' || now.resupply_feasibility
        || ',"event_time":"' || strftime(now.event_time, '%Y-%m-%d %H:%M:%S.%gZ') || '"}'
        AS record_value
FROM {{baseline.gold_logistics_readiness}} was
FULL JOIN {{current.gold_logistics_readiness}} now USING (unit_id, region_id)
WHERE was IS DISTINCT FROM now
