SELECT file_path, is_refused,
    count(line_no) FILTER (reason IS NULL) AS n_loaded, count(reason) AS n_rejected,
    min(ts) FILTER (reason IS NULL) AS first_ts, max(ts) FILTER (reason IS NULL) AS last_ts
FROM (SELECT DISTINCT file_path, is_refused FROM checked_lines)
LEFT JOIN validated_lines USING (file_path)
GROUP BY ALL
