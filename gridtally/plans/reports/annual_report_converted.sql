SELECT country_code, year(ts)::INT AS date, zone_name,
    avg(ci_direct) AS carbon_mean, min(ci_direct) AS carbon_min, max(ci_direct) AS carbon_max,
    avg(cfe_pct) AS cfe_mean, min(cfe_pct) AS cfe_min, max(cfe_pct) AS cfe_max
FROM measured_records
WHERE kind = 'converted' AND ts IS NOT NULL AND zone_name <> ''
    AND NOT contains(file_path, 'result')
GROUP BY ALL
