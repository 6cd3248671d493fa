WITH hours AS (
    SELECT zone_id, strftime(ts, '%Y_%m') AS month, stored.landed_at IS NULL AS is_new,
        is_new OR sent.received_at >= stored.landed_at AS wins,
        stored.ci_direct AS old_carbon, if(wins, sent.ci_direct, stored.ci_direct) AS new_carbon,
        stored.cfe_pct AS old_cfe, if(wins, sent.cfe_pct, stored.cfe_pct) AS new_cfe
    FROM readings AS stored FULL JOIN standing_messages AS sent USING (zone_id, ts)
)
SELECT zone_id, month, count(*) FILTER (is_new) AS n_inserted,
    count(*) FILTER (old_carbon <> new_carbon OR old_cfe <> new_cfe) AS n_changed,
    avg(old_carbon) AS carbon_before, avg(new_carbon) AS carbon_after,
    avg(old_cfe) AS cfe_before, avg(new_cfe) AS cfe_after
FROM hours
GROUP BY zone_id, month
HAVING n_inserted + n_changed > 0
