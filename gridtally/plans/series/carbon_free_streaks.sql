WITH steps AS (
    SELECT *, lag(cfe_pct) OVER in_time >= 90 AND lag(ts) OVER in_time = ts - INTERVAL 1 HOUR
        AS continues
    FROM readings
    WINDOW in_time AS (PARTITION BY zone_id ORDER BY ts)
),
streaks AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY zone_id ORDER BY ts) AS streak
    FROM steps WHERE cfe_pct >= 90
)
SELECT zone_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_hours,
    min(cfe_pct) AS cfe_min, avg(ci_direct) AS carbon_mean
FROM streaks
GROUP BY zone_id, streak
