SELECT u.id AS unit_id, u.name, u.domain, p.* EXCLUDE (unit_id),
    (SELECT count(*) FROM {{landed.unit_status_updates}} s WHERE s.unit_id = u.id) AS reports
FROM {{landed.units}} u
LEFT JOIN {{last_positions}} p ON p.unit_id = u.id
