SELECT country, year, ranking,
    row_number() OVER (
        PARTITION BY country, year, ranking ORDER BY carbon_weight * ci_direct, ts, zone_id
    )::INT AS position,
    zone_id, ts, ci_direct, cfe_pct
FROM country_readings, rankings
WHERE carbon_weight <> 0
QUALIFY position <= 5
