WITH finite AS (
    SELECT *,
        if(isfinite(ci_direct), ci_direct, NULL) AS direct,
        if(isfinite(ci_lifecycle), ci_lifecycle, NULL) AS lifecycle,
        if(isfinite(cfe_pct), cfe_pct, NULL) AS cfe,
        if(isfinite(re_pct), re_pct, NULL) AS renewable,
        count(*) OVER (PARTITION BY file_path) AS n_rows
    FROM hourly_readings
),
findings AS (
    SELECT file_path, n_rows, ts, unnest([
        if(NOT (isfinite(ci_direct) AND isfinite(ci_lifecycle) AND isfinite(cfe_pct)
            AND isfinite(re_pct)), 'not_finite', NULL),
        if(direct < 0 OR lifecycle < 0, 'negative_intensity', NULL),
        if(cfe NOT BETWEEN 0 AND 100 OR renewable NOT BETWEEN 0 AND 100, 'percent_range', NULL),
        if(renewable > cfe, 'renewable_above_cfe', NULL),
        if(direct > lifecycle, 'direct_above_lifecycle', NULL),
        if(ts <> date_trunc('hour', ts), 'off_hour', NULL)
    ]) AS rule
    FROM finite
)
SELECT file_path, rule, count(*) AS n_broken, n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM findings
WHERE rule IS NOT NULL
GROUP BY ALL
