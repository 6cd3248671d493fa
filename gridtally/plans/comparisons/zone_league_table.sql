WITH placed AS (
    SELECT year, zone_id, count(*) AS n_rows, avg(ci_direct) AS carbon_mean,
        rank() OVER (PARTITION BY year ORDER BY round(avg(ci_direct), 6)) AS place,
        count(*) OVER (PARTITION BY year) AS n_zones
    FROM zone_rows
    GROUP BY year, zone_id
)
SELECT placed.*, earlier.place - placed.place AS places_gained
FROM placed
LEFT JOIN placed earlier ON earlier.zone_id = placed.zone_id AND earlier.year = placed.year - 1
