SELECT this.zone_id, this.month, this.carbon_mean, this.cfe_mean,
    earlier.carbon_mean AS carbon_last_year, earlier.cfe_mean AS cfe_last_year,
    if(earlier.carbon_mean >= 0.000001, this.carbon_mean / earlier.carbon_mean, NULL)
        AS carbon_ratio,
    (
        SELECT sum(carbon_mean * n_rows) / sum(n_rows) FROM zone_months so_far
        WHERE so_far.zone_id = this.zone_id AND so_far.year = this.year
            AND so_far.month <= this.month
    ) AS carbon_year_to_date
FROM zone_months this
LEFT JOIN zone_months earlier
    ON earlier.zone_id = this.zone_id AND earlier.month_start = this.month_start - INTERVAL 1 YEAR
