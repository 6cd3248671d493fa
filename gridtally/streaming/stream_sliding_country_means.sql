SELECT country, date_trunc('hour', ts) - to_hours(hour(ts) % 6 + back) AS window_start,
    count(*) AS n_messages, avg(ci_direct) AS carbon_mean, max(ci_direct) AS carbon_max,
    avg(cfe_pct) AS cfe_mean
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM messages WHERE country <> '')
GROUP BY ALL
