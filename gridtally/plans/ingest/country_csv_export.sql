SELECT country_code, year, date_trunc('second', ts) AS ts,
    nullif(country, '') AS country,
    nullif(zone_name, '') AS zone_name,
    nullif(zone_id, '') AS zone_id,
    if(isfinite(ci_direct), ci_direct, NULL) AS ci_direct,
    if(isfinite(ci_lifecycle), ci_lifecycle, NULL) AS ci_lifecycle,
    if(isfinite(cfe_pct), cfe_pct, NULL) AS cfe_pct,
    if(isfinite(re_pct), re_pct, NULL) AS re_pct,
    nullif(data_source, '') AS data_source,
    nullif(data_estimated, '') AS data_estimated,
    nullif(estimation_method, '') AS estimation_method
FROM landed
WHERE ts IS NOT NULL
