WITH loads AS (
    SELECT year(landed_at)::INT AS load_year, year, zone_id, count(*) AS n_new
    FROM zone_rows GROUP BY ALL
)
SELECT load_year, year, zone_id, n_new, count(*) AS n_rows,
    avg(ci_direct) AS carbon_mean, min(ci_direct) AS carbon_min, max(ci_direct) AS carbon_max,
    avg(cfe_pct) AS cfe_mean, min(cfe_pct) AS cfe_min, max(cfe_pct) AS cfe_max
FROM loads JOIN zone_rows USING (year, zone_id)
WHERE year(landed_at) <= load_year
GROUP BY ALL
