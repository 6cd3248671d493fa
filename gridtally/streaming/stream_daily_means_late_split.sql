SELECT zone_id, ts::DATE AS day,
    count(*) FILTER (NOT is_late) AS n_on_time, count(*) FILTER (is_late) AS n_late,
    avg(ci_direct) FILTER (NOT is_late) AS carbon_mean, avg(cfe_pct) FILTER (NOT is_late) AS cfe_mean
FROM (SELECT *, received_at > ts + INTERVAL 48 HOUR AS is_late FROM zone_messages)
GROUP BY ALL
