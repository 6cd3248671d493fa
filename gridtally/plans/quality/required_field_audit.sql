SELECT file_path, count(*) AS n_rows,
    count(*) FILTER (is_usable) AS n_monthly,
    count(*) FILTER (is_usable AND zone_id <> '') AS n_annual_by_id,
    count(*) FILTER (is_usable AND zone_name <> '') AS n_annual_by_name,
    count(*) FILTER (is_strict) AS n_monthly_strict,
    avg(ci_direct) FILTER (is_usable) AS carbon_mean,
    avg(ci_direct) FILTER (is_strict) AS carbon_mean_strict
FROM (
    SELECT *, ts IS NOT NULL AND isfinite(ci_direct) AND isfinite(cfe_pct) AS is_usable,
        is_usable AND isfinite(ci_lifecycle) AND isfinite(re_pct) AS is_strict
    FROM hourly_readings
)
GROUP BY ALL
