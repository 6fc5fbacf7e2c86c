WITH newest AS (
    SELECT DISTINCT ON (unit_id) * FROM {{gold_logistics_readiness}}
    ORDER BY event_time DESC, region_id DESC
)
SELECT r.id AS region_id, r.region_name, count(unit_id) AS units,
    count(*) FILTER (resupply_feasibility = 1) AS feasible_units,
    bool_and(resupply_feasibility = 1) AS can_proceed,
    min(projected_supply) AS min_projected_supply, avg(projected_supply) AS avg_projected_supply,
    max(event_time) AS as_of
FROM {{landed.regions}} r LEFT JOIN newest ON newest.region_id = r.id
GROUP BY ALL
