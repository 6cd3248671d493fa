WITH steps AS (
    SELECT *, lag(ci_direct) OVER in_time = ci_direct AND lag(cfe_pct) OVER in_time = cfe_pct
        AND lag(ts) OVER in_time = ts - INTERVAL 1 HOUR AS continues
    FROM readings
    WINDOW in_time AS (PARTITION BY zone_id ORDER BY ts)
),
runs AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY zone_id ORDER BY ts) AS run FROM steps
)
SELECT zone_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_hours, ci_direct, cfe_pct
FROM runs
GROUP BY zone_id, run, ci_direct, cfe_pct
HAVING n_hours >= 6
