SELECT country_code, left(fields[1], 4)::INT AS date, zone_id,
    avg(ci_direct) AS carbon_mean, min(ci_direct) AS carbon_min, max(ci_direct) AS carbon_max,
    avg(cfe_pct) AS cfe_mean, min(cfe_pct) AS cfe_min, max(cfe_pct) AS cfe_max
FROM measured_records
WHERE kind = 'split' AND regexp_matches(fields[1], '^[0-9]{4}') AND zone_id <> ''
    AND NOT contains(file_path, 'result')
GROUP BY ALL
