SELECT country_code, zone_id, month, count(*) AS n_rows,
    sum(ci_direct) AS carbon_sum, min(ci_direct) AS carbon_min, max(ci_direct) AS carbon_max,
    sum(cfe_pct) AS cfe_sum, min(cfe_pct) AS cfe_min, max(cfe_pct) AS cfe_max
FROM zone_rows
GROUP BY ALL
