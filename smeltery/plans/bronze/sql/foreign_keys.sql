-- Every non-null reference of every row, with the table that it points to.
WITH keys(table_name, column_name, parent_table) AS (
    VALUES
        ('weapons', 'unit_id', 'units'),
        ('sensors', 'unit_id', 'units'),
        ('detections', 'sensor_id', 'sensors'),
        ('detections', 'target_id', 'targets'),
        ('detections', 'region_id', 'regions'),
        ('weather_events', 'region_id', 'regions'),
        ('unit_status_updates', 'unit_id', 'units'),
        ('unit_status_updates', 'region_id', 'regions'),
        ('supply_status', 'unit_id', 'units'),
        ('supply_status', 'region_id', 'regions'),
        ('cyber_ew_events', 'source_id', 'units'),
        ('cyber_ew_events', 'target_sensor_id', 'sensors'),
        ('engagement_events', 'attacker_id', 'units'),
        ('engagement_events', 'target_id', 'targets'),
        ('engagement_events', 'weapon_id', 'weapons'),
        ('alerts', 'detection_id', 'detections'),
        ('commands', 'alert_id', 'alerts'),
        ('commands', 'unit_id', 'units'),
        ('commands', 'user_id', 'users')
)
SELECT table_name, id, column_name, parent_table, parent_id
FROM (
    UNPIVOT (SELECT table_name, id, COLUMNS('_id$') FROM {{input.all_rows}})
    ON COLUMNS('_id$') INTO NAME column_name VALUE parent_id
)
JOIN keys USING (table_name, column_name)
