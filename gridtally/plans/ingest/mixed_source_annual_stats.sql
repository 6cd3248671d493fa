SELECT year(ts)::INT AS year, zone_id,
    count(*) FILTER (kind = 'typed') AS n_typed,
    count(*) FILTER (kind = 'csv') AS n_csv,
    count(*) FILTER (kind = 'converted') AS n_converted,
    avg(ci_direct) AS carbon_mean, min(ci_direct) AS carbon_min, max(ci_direct) AS carbon_max,
    avg(cfe_pct) AS cfe_mean, min(cfe_pct) AS cfe_min, max(cfe_pct) AS cfe_max
FROM (
    SELECT 'typed' AS kind, ts, zone_id, ci_direct, cfe_pct FROM usable
    UNION ALL
    SELECT kind, ts, zone_id, ci_direct, cfe_pct FROM measured_records WHERE kind <> 'split'
)
WHERE ts IS NOT NULL AND zone_id <> ''
GROUP BY ALL
