SELECT zone_id, ts::DATE AS day, count(*) AS n_readings,
    avg(ci_direct) AS carbon_mean, avg(cfe_pct) AS cfe_mean,
    arg_min(ci_direct, ts) AS carbon_first, arg_max(ci_direct, ts) AS carbon_last,
    min(ci_direct) AS carbon_min, first(ts ORDER BY ci_direct, ts) AS min_ts,
    max(ci_direct) AS carbon_max, first(ts ORDER BY ci_direct DESC, ts) AS max_ts
FROM readings
GROUP BY ALL
