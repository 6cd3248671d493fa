SELECT zone_id, strftime(ts, '%Y_%m') AS month, count(*) AS n_readings,
    sum(n_messages - 1)::BIGINT AS n_superseded,
    avg(ci_direct) AS carbon_mean, min(ci_direct) AS carbon_min, max(ci_direct) AS carbon_max,
    avg(cfe_pct) AS cfe_mean, min(cfe_pct) AS cfe_min, max(cfe_pct) AS cfe_max
FROM standing_messages
GROUP BY ALL
