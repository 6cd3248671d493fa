SELECT zone_id, ranking,
    row_number() OVER (
        PARTITION BY zone_id, ranking
        ORDER BY round(carbon_weight * carbon_mean + cfe_weight * cfe_mean, 6), month
    )::INT AS position,
    month, carbon_mean, cfe_mean
FROM zone_months, rankings
QUALIFY position <= 5
