SELECT zone_id, ts, ci_direct, cfe_pct, landed_at, n_rows, n_values
FROM readings
JOIN (
    SELECT zone_id, ts, count(*) AS n_rows, count(DISTINCT (ci_direct, cfe_pct)) AS n_values
    FROM zone_rows GROUP BY ALL
) USING (zone_id, ts)
