SELECT country_code, year, zone_id, count(*) AS n_rows,
    avg(ci_direct) AS carbon_mean, min(ci_direct) AS carbon_min, max(ci_direct) AS carbon_max,
    avg(cfe_pct) AS cfe_mean, min(cfe_pct) AS cfe_min, max(cfe_pct) AS cfe_max
FROM zone_rows
WHERE NOT contains(file_path, 'result')
GROUP BY ALL
