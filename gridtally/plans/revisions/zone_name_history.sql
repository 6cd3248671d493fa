WITH names AS (
    SELECT zone_id, ts, zone_name FROM landed
    WHERE ts IS NOT NULL AND zone_id <> '' AND zone_name <> ''
    QUALIFY row_number() OVER (PARTITION BY zone_id, ts ORDER BY landed_at DESC, zone_name DESC) = 1
),
changes AS (
    SELECT *, zone_name IS DISTINCT FROM lag(zone_name) OVER (PARTITION BY zone_id ORDER BY ts)
        AS is_new
    FROM names
),
versions AS (
    SELECT *, (sum(is_new::INT) OVER (PARTITION BY zone_id ORDER BY ts))::INT AS version
    FROM changes
)
SELECT zone_id, version, zone_name, min(ts) AS valid_from,
    lead(min(ts)) OVER (PARTITION BY zone_id ORDER BY version) AS valid_to, count(*) AS n_times
FROM versions
GROUP BY zone_id, version, zone_name
