SELECT file_path, line_no, country_code,
    ts, country, zone_name, zone_id, ci_direct, ci_lifecycle, cfe_pct, re_pct,
    data_source, data_estimated, estimation_method
FROM validated_lines
WHERE reason IS NULL
