SELECT country_code, year AS date, zone_id,
    avg(ci_direct) AS carbon_mean, min(ci_direct) AS carbon_min, max(ci_direct) AS carbon_max,
    avg(cfe_pct) AS cfe_mean, min(cfe_pct) AS cfe_min, max(cfe_pct) AS cfe_max,
    row_number() OVER (PARTITION BY country_code ORDER BY year, zone_id)::INT AS position
FROM zone_rows
WHERE NOT contains(file_path, 'result')
GROUP BY country_code, year, zone_id
QUALIFY position <= 10
