WITH delays AS (
    SELECT country, unnest(['first', 'last']) AS message,
        unnest([min(received_at), max(received_at)]) AS received, ts
    FROM zone_messages WHERE country <> ''
    GROUP BY country, zone_id, ts
)
SELECT country, message, count(*) AS n_zone_hours,
    quantile_cont(hours, 0.5::DOUBLE) AS p50_hours, quantile_cont(hours, 0.9::DOUBLE) AS p90_hours,
    quantile_cont(hours, 0.99::DOUBLE) AS p99_hours
FROM (SELECT *, (epoch_us(received) - epoch_us(ts)) / 3600e6 AS hours FROM delays)
GROUP BY ALL
