WITH files AS (
    SELECT source_table, file_path,
        coalesce(nullif(regexp_extract(file_path, '^.*/([A-Z]{2})_.*\.(?:csv|parquet)$', 1), ''),
            'unknown') AS country_code,
        count(*) AS n_rows
    FROM (
        SELECT 'hourly_readings' AS source_table, file_path FROM hourly_readings
        UNION ALL SELECT 'hourly_csv_lines', file_path FROM hourly_csv_lines
        UNION ALL SELECT 'hourly_converted', file_path FROM hourly_converted
    )
    GROUP BY ALL
)
SELECT *, NOT contains(file_path, 'result') AS in_annual, country_code = 'IT' AS in_monthly,
    count(*) OVER (PARTITION BY source_table, country_code) AS country_files
FROM files
