SELECT file_path, count(*) AS n_usable, count(*) FILTER (place = 1) AS n_current,
    n_current = 0 AS is_superseded
FROM (
    SELECT file_path, row_number() OVER (
        PARTITION BY zone_id, ts
        ORDER BY landed_at DESC, ci_direct DESC, cfe_pct DESC, file_path DESC) AS place
    FROM zone_rows
)
GROUP BY file_path
