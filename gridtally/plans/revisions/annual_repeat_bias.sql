WITH delivered AS (
    SELECT year, zone_id, count(*) AS n, avg(ci_direct) AS carbon, avg(cfe_pct) AS cfe
    FROM zone_rows GROUP BY ALL
),
standing AS (
    SELECT year, zone_id, count(*) AS n, avg(ci_direct) AS carbon, avg(cfe_pct) AS cfe
    FROM readings GROUP BY ALL
)
SELECT year, zone_id, delivered.n AS n_rows, standing.n AS n_readings,
    delivered.carbon AS carbon_all_rows, standing.carbon AS carbon_current,
    delivered.cfe AS cfe_all_rows, standing.cfe AS cfe_current
FROM delivered JOIN standing USING (year, zone_id)
