WITH months AS (
    SELECT country_code, month AS date, avg(ci_direct) AS carbon_mean, avg(cfe_pct) AS cfe_mean
    FROM usable GROUP BY ALL
)
SELECT country_code, ranking,
    row_number() OVER (
        PARTITION BY country_code, ranking
        ORDER BY round(carbon_weight * carbon_mean + cfe_weight * cfe_mean, 6), date
    )::INT AS position,
    date, carbon_mean, cfe_mean
FROM months, rankings
QUALIFY position <= 5
