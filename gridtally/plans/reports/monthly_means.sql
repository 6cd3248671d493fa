SELECT country_code, month AS date, count(*) AS n_rows,
    avg(ci_direct) AS carbon_mean, avg(cfe_pct) AS cfe_mean
FROM usable
GROUP BY ALL
