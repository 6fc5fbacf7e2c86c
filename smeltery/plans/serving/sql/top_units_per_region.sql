WITH best AS (
    SELECT DISTINCT ON (unit_id) g.*
    FROM {{gold_effective_unit_strength}} g JOIN {{last_positions}} p USING (unit_id, region_id)
    WHERE p.status IN ('ready', 'engaged') AND attacking_strength IS NOT NULL
    ORDER BY attacking_strength DESC, weapon_id
)
SELECT region_id,
    (row_number() OVER (PARTITION BY region_id ORDER BY attacking_strength DESC, unit_id))::INTEGER
        AS position,
    unit_id, u.name AS unit_name, weapon_id, attacking_strength, effective_range_km
FROM best JOIN {{landed.units}} u ON u.id = unit_id
QUALIFY position <= 5
