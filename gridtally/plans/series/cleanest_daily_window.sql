WITH slots AS (
    SELECT a.zone_id, a.ts, a.ci_direct,
        (a.ci_direct + b.ci_direct + c.ci_direct + d.ci_direct) / 4 AS mean
    FROM readings a
    LEFT JOIN readings b ON b.zone_id = a.zone_id AND b.ts = a.ts + INTERVAL 1 HOUR
    LEFT JOIN readings c ON c.zone_id = a.zone_id AND c.ts = a.ts + INTERVAL 2 HOUR
    LEFT JOIN readings d ON d.zone_id = a.zone_id AND d.ts = a.ts + INTERVAL 3 HOUR
)
SELECT zone_id, ts::DATE AS day,
    first(ts ORDER BY round(mean, 6) NULLS LAST, ts) AS start_ts,
    first(mean ORDER BY round(mean, 6) NULLS LAST, ts) AS slot_carbon_mean,
    avg(ci_direct) AS day_carbon_mean,
    count(mean) AS n_slots
FROM slots
GROUP BY zone_id, day
HAVING n_slots > 0
