WITH steps AS (
    SELECT *, ts <= lag(ts) OVER (PARTITION BY zone_id ORDER BY ts) + INTERVAL 3 HOUR AS continues
    FROM zone_messages WHERE ci_direct >= 400
),
episodes AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY zone_id ORDER BY ts) AS episode FROM steps
)
SELECT zone_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_messages,
    max(ci_direct) AS carbon_max
FROM episodes
GROUP BY zone_id, episode
