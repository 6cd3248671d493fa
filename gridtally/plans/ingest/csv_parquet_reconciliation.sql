WITH csv AS (
    SELECT zone_id, ts, ci_direct, cfe_pct FROM measured_records
    WHERE kind = 'csv' AND ts IS NOT NULL AND zone_id <> ''
),
parquet AS (SELECT zone_id, ts, ci_direct, cfe_pct FROM zone_rows)
SELECT zone_id, year(ts)::INT AS year,
    count(*) FILTER (side = 'both') AS n_matched,
    count(*) FILTER (side = 'csv') AS n_only_csv,
    count(*) FILTER (side = 'parquet') AS n_only_parquet
FROM (
    SELECT 'both' AS side, * FROM (FROM csv INTERSECT ALL FROM parquet)
    UNION ALL SELECT 'csv', * FROM (FROM csv EXCEPT ALL FROM parquet)
    UNION ALL SELECT 'parquet', * FROM (FROM parquet EXCEPT ALL FROM csv)
)
GROUP BY ALL
