WITH files AS (
    SELECT DISTINCT file_path, is_refused FROM checked_lines WHERE NOT contains(file_path, 'result')
),
judged AS (
    SELECT file_path, ci_direct,
        kind = 'split' AND regexp_matches(fields[1], '^[0-9]{4}') AND zone_id <> '' AS as_text,
        kind = 'csv' AND ts IS NOT NULL AND zone_name <> '' AS as_table
    FROM measured_records
)
SELECT file_path, is_refused,
    count(*) FILTER (as_text) AS n_text, avg(ci_direct) FILTER (as_text) AS carbon_text,
    count(*) FILTER (as_table) AS n_table, avg(ci_direct) FILTER (as_table) AS carbon_table
FROM files LEFT JOIN judged USING (file_path)
GROUP BY ALL
