SELECT ts, country, zone_name, zone_id, ci_direct, ci_lifecycle, cfe_pct, re_pct,
    data_source, data_estimated, estimation_method, file_path, country_code
FROM typed_records
WHERE kind = 'converted'
