WITH centred AS (
    SELECT *, median(ci_direct) OVER (PARTITION BY zone_id, hour(ts)) AS typical FROM readings
)
SELECT zone_id, ts, ci_direct, typical, median(abs(ci_direct - typical)) OVER alike AS spread
FROM centred
WINDOW alike AS (PARTITION BY zone_id, hour(ts))
QUALIFY count(*) OVER alike >= 10 AND abs(ci_direct - typical) - 6 * spread > 0.000001
