WITH months AS (
    SELECT country_code, month AS date, avg(ci_direct) AS carbon, avg(cfe_pct) AS cfe
    FROM usable GROUP BY ALL
),
lines AS (
    SELECT 'query1_' || country_code || '.csv' AS file_name, country_code,
        printf('%04d', year) AS date, avg(ci_direct) AS carbon, avg(cfe_pct) AS cfe
    FROM zone_rows WHERE NOT contains(file_path, 'result')
    GROUP BY country_code, year, zone_id
    UNION ALL
    SELECT 'query2_' || country_code || '_full.csv', * FROM months
    UNION ALL
    SELECT 'query2_' || country_code || '_rk.csv', months.* FROM months, rankings
    QUALIFY row_number() OVER (
        PARTITION BY country_code, ranking
        ORDER BY round(carbon_weight * carbon + cfe_weight * cfe, 6), date) <= 5
)
SELECT file_name, country_code, count(*) AS n_lines, min(date) AS first_date,
    max(date) AS last_date, sum(carbon) AS carbon_total, sum(cfe) AS cfe_total
FROM lines GROUP BY ALL
