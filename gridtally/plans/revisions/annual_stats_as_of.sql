WITH past_readings AS (
    SELECT * FROM zone_rows WHERE landed_at < TIMESTAMP '2024-02-01'
    QUALIFY row_number() OVER (
        PARTITION BY zone_id, ts ORDER BY landed_at DESC, ci_direct DESC, cfe_pct DESC) = 1
),
past AS (
    SELECT year, zone_id, count(*) AS n, avg(ci_direct) AS carbon, avg(cfe_pct) AS cfe
    FROM past_readings GROUP BY ALL
),
today AS (
    SELECT year, zone_id, count(*) AS n, avg(ci_direct) AS carbon, avg(cfe_pct) AS cfe
    FROM readings GROUP BY ALL
)
SELECT year, zone_id,
    coalesce(past.n, 0) AS n_then, past.carbon AS carbon_then, past.cfe AS cfe_then,
    today.n AS n_now, today.carbon AS carbon_now, today.cfe AS cfe_now
FROM today LEFT JOIN past USING (year, zone_id)
