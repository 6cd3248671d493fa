WITH covered AS (SELECT DISTINCT zone_id, date_trunc('hour', ts) AS hour FROM zone_rows),
steps AS (SELECT *, lead(hour) OVER (PARTITION BY zone_id ORDER BY hour) AS next FROM covered)
SELECT zone_id, hour + INTERVAL 1 HOUR AS gap_start, next - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', hour, next) - 1 AS n_hours
FROM steps
WHERE n_hours > 0
