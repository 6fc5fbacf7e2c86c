SELECT id, region_name, terrain_type, infrastructure_level, area_sqkm, lat_center, lon_center,
    classification, update_timestamp
FROM {{input.accepted_rows}}
WHERE table_name = 'regions'
