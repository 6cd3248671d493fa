WITH neighbours AS (
    SELECT zone_id, ts, ci_direct, cfe_pct,
        date_diff('hour', ts, lead(ts) OVER in_time) AS n_hours,
        lead(ci_direct) OVER in_time AS next_carbon,
        lead(cfe_pct) OVER in_time AS next_cfe
    FROM readings
    WHERE ts = date_trunc('hour', ts)
    WINDOW in_time AS (PARTITION BY zone_id ORDER BY ts)
)
SELECT zone_id, ts, ci_direct, cfe_pct, false AS is_filled FROM neighbours
UNION ALL
SELECT zone_id, ts + to_hours(step), ci_direct + (next_carbon - ci_direct) * step / n_hours,
    cfe_pct + (next_cfe - cfe_pct) * step / n_hours, true
FROM neighbours JOIN range(1, 7) AS steps(step) ON step < n_hours
WHERE n_hours <= 7
