SELECT country_code, year, count(DISTINCT month)::INT AS n_months,
    count(DISTINCT zone_id) AS n_zones, count(*) AS n_rows,
    avg(ci_direct) AS carbon_mean, min(ci_direct) AS carbon_min, max(ci_direct) AS carbon_max,
    avg(cfe_pct) AS cfe_mean, min(cfe_pct) AS cfe_min, max(cfe_pct) AS cfe_max
FROM zone_rows
GROUP BY ALL
