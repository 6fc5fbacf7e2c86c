-- The columns that fail a check of their own value, in all tables.
WITH labels AS (
    UNPIVOT (
        SELECT table_name, id, lower(trim(COLUMNS([
            'target_type', 'estimated_intent', 'domain', 'effective_domain', 'target_domain',
            'impact_domain', 'threat_level', 'level', 'iff_status', 'role', 'status', 'type',
            'effect', 'result', 'unit_type', 'sensor_type'
        ]), ' ')) FROM {{input.all_rows}}
    ) ON COLUMNS(* EXCLUDE (table_name, id)) INTO NAME column_name VALUE label
), numbers AS (
    UNPIVOT (
        SELECT table_name, id, COLUMNS([
            'infrastructure_level', 'hit_probability', 'confidence', 'intensity', 'health_percent',
            'supply_level', 'lat', 'lat_center', 'lon', 'lon_center', 'area_sqkm', 'max_range_km',
            'range_km', 'speed_kmh', 'wind_speed_kmh', 'precipitation_mm'
        ])::DECIMAL(38, 8) FROM {{input.all_rows}}
    ) ON COLUMNS(* EXCLUDE (table_name, id)) INTO NAME column_name VALUE number
), rule_sets AS (
    SELECT id, CASE WHEN json_valid(rules) THEN rules END::JSON AS rules
    FROM {{input.roe_updates}} WHERE rules IS NOT NULL
)
SELECT table_name, id, column_name, 'not_allowed' AS reason FROM labels
WHERE NOT CASE
    WHEN column_name LIKE '%domain' THEN label IN ('land', 'sea', 'air', 'space', 'cyber')
    WHEN column_name LIKE '%level' THEN label IN ('low', 'medium', 'high', 'critical')
    WHEN column_name = 'target_type' THEN label IN ('missile', 'aircraft', 'tank', 'ship', 'drone')
    WHEN column_name = 'estimated_intent' THEN label IN ('attack', 'recon', 'retreat', 'unknown')
    WHEN column_name = 'iff_status' THEN label IN ('friend', 'foe', 'neutral', 'unknown')
    WHEN column_name = 'role' THEN label IN ('commander', 'analyst', 'operator')
    WHEN column_name = 'effect' THEN label IN ('jammed', 'spoofed', 'disabled', 'ddos')
    WHEN column_name = 'result' THEN label IN ('destroyed', 'damaged', 'escaped', 'missed')
    WHEN column_name IN ('unit_type', 'sensor_type') THEN label <> ''
    WHEN column_name = 'type'
        THEN table_name = 'weapons' OR label IN ('rain', 'fog', 'storm', 'solar_flare')
    WHEN table_name = 'sensors' THEN label IN ('active', 'inactive', 'degraded')
    WHEN table_name = 'alerts' THEN label IN ('active', 'resolved', 'acknowledged', 'dismissed')
    ELSE label IN ('ready', 'engaged', 'damaged', 'destroyed', 'retreat')
END
UNION ALL
SELECT table_name, id, column_name, 'out_of_range' FROM numbers
WHERE NOT CASE
    WHEN column_name IN ('infrastructure_level', 'hit_probability', 'confidence', 'intensity')
        THEN number BETWEEN 0 AND 1
    WHEN column_name IN ('health_percent', 'supply_level') THEN number BETWEEN 0 AND 100
    WHEN column_name LIKE 'lat%' THEN number BETWEEN -90 AND 90
    WHEN column_name LIKE 'lon%' THEN number BETWEEN -180 AND 180
    WHEN column_name IN ('area_sqkm', 'max_range_km') THEN number > 0
    ELSE number >= 0
END
UNION ALL
SELECT 'roe_updates', id, 'rules', 'not_allowed' FROM rule_sets
WHERE json_type(rules) IS DISTINCT FROM 'ARRAY' OR NOT list_has_all(
    ['no_collateral', 'restrict_airspace', 'engage_foe_only', 'minimize_civilian_risk'],
    [coalesce(lower(trim(name, ' ')), '') FOR name IN json_extract_string(rules, '$[*]')]
)
UNION ALL
SELECT 'commands', id, 'alert_id', 'missing' FROM {{input.commands}} WHERE alert_id IS NULL
UNION ALL
SELECT 'commands', id, 'unit_id', 'missing' FROM {{input.commands}} WHERE unit_id IS NULL
