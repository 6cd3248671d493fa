WITH ramps AS (
    SELECT later.zone_id, later.month, later.ts,
        round(later.ci_direct - earlier.ci_direct, 6) AS ramp
    FROM readings later
    JOIN readings earlier
        ON earlier.zone_id = later.zone_id AND earlier.ts = later.ts - INTERVAL 1 HOUR
)
SELECT zone_id, month, count(*) AS n_ramps, avg(abs(ramp)) AS mean_abs_ramp,
    max(ramp) AS max_ramp, first(ts ORDER BY ramp DESC, ts) AS max_ramp_ts,
    min(ramp) AS min_ramp, first(ts ORDER BY ramp, ts) AS min_ramp_ts
FROM ramps
GROUP BY ALL
