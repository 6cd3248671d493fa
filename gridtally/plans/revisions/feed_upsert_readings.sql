WITH both_sides AS (
    SELECT zone_id, ts, stored, sent,
        CASE WHEN stored.landed_at IS NULL THEN 'inserted'
            WHEN sent.received_at >= stored.landed_at THEN 'updated'
            ELSE 'kept' END AS action
    FROM readings AS stored FULL JOIN standing_messages AS sent USING (zone_id, ts)
)
SELECT zone_id, ts,
    if(action = 'kept', stored.ci_direct, sent.ci_direct) AS ci_direct,
    if(action = 'kept', stored.cfe_pct, sent.cfe_pct) AS cfe_pct,
    if(action = 'kept', stored.landed_at, sent.received_at) AS updated_at,
    action
FROM both_sides
