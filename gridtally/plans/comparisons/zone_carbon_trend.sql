SELECT later.zone_id, count(DISTINCT later.month) AS n_months, count(earlier.month) AS n_pairs,
    median((later.carbon_mean - earlier.carbon_mean) / (later.year - earlier.year))
        AS carbon_per_year,
    median((later.cfe_mean - earlier.cfe_mean) / (later.year - earlier.year)) AS cfe_per_year
FROM zone_months later
LEFT JOIN zone_months earlier
    ON earlier.zone_id = later.zone_id AND earlier.year < later.year
    AND month(earlier.month_start) = month(later.month_start)
GROUP BY ALL
