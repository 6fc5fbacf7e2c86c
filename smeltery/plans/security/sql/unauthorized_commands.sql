WITH judged AS (
    SELECT DISTINCT ON (c.id) c.id AS command_id, c.alert_id, c.user_id, c.event_time,
        CASE
            WHEN c.user_id IS NULL OR c.event_time IS NULL THEN 'unverifiable'
            WHEN u.id IS NULL THEN 'unknown_user'
            WHEN u.op = 'd' THEN 'deleted_user'
            WHEN u.role IS DISTINCT FROM 'commander' THEN 'wrong_role'
        END AS reason,
        if(reason = 'wrong_role', u.role, NULL) AS role_then
    FROM {{current.commands}} c
    LEFT JOIN {{changes.users}} u
        ON u.id = c.user_id AND u.ts_ms <= epoch_ms(date_trunc('millisecond', c.event_time))
    ORDER BY u.ts_ms DESC, u.record_offset DESC
)
SELECT judged.*, now.role AS role_now
FROM judged LEFT JOIN {{current.users}} now ON now.id = judged.user_id
WHERE reason IS NOT NULL
