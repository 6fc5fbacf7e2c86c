-- Offers the rows one at a time, carrying along the ids and designators inserted so far.
WITH RECURSIVE offers AS (
    SELECT record_offset, id, target_id, row_number() OVER (ORDER BY record_offset) AS turn,
        id IN (SELECT id FROM {{landed.targets}}) AS id_landed,
        target_id IN (SELECT target_id FROM {{landed.targets}}) AS designator_landed
    FROM {{changes.targets}} WHERE op = 'c'
), turns AS (
    SELECT 0::BIGINT AS turn, '' AS outcome, []::VARCHAR[] AS ids, []::VARCHAR[] AS designators
    UNION ALL
    SELECT o.turn,
        CASE
            WHEN id_landed OR list_contains(ids, id) THEN 'id_exists'
            WHEN designator_landed OR list_contains(designators, target_id) THEN 'designator_exists'
            ELSE 'inserted'
        END AS verdict,
        if(verdict = 'inserted', list_append(ids, id), ids),
        if(verdict = 'inserted', list_append(designators, target_id), designators)
    FROM turns t JOIN offers o ON o.turn = t.turn + 1
)
SELECT record_offset, id, target_id, outcome FROM offers JOIN turns USING (turn)
