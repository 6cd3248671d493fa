WITH compared AS (
    SELECT own.country, own.zone_id, own.year, own.ts, own.ci_direct,
        avg(peer.ci_direct) AS peer_mean, min(peer.ci_direct) AS peer_min,
        max(peer.ci_direct) AS peer_max
    FROM country_readings own
    JOIN country_readings peer
        ON peer.country = own.country AND peer.ts = own.ts AND peer.zone_id <> own.zone_id
    GROUP BY ALL
)
SELECT country, zone_id, year, count(*) AS n_readings, avg(ci_direct) AS carbon_mean,
    avg(peer_mean) AS peer_carbon_mean,
    count(*) FILTER (ci_direct < peer_min) AS n_cleanest,
    count(*) FILTER (ci_direct > peer_max) AS n_dirtiest
FROM compared
GROUP BY ALL
