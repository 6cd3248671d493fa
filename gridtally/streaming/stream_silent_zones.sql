SELECT zone_id, received_at AS silent_from,
    lead(received_at) OVER (PARTITION BY zone_id ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT zone_id, received_at FROM hourly_feed WHERE zone_id <> '')
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM hourly_feed))
    > silent_from + INTERVAL 3 HOUR
