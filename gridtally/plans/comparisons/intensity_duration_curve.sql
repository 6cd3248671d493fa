WITH bands AS (
    SELECT zone_id, year, (floor(ci_direct / 25) * 25)::BIGINT AS band_from, count(*) AS n_readings
    FROM readings GROUP BY ALL
)
SELECT *,
    (sum(n_readings) OVER (PARTITION BY zone_id, year ORDER BY band_from DESC))::BIGINT
        AS n_at_or_above,
    n_at_or_above / (sum(n_readings) OVER (PARTITION BY zone_id, year))::DOUBLE
        AS share_at_or_above
FROM bands
