SELECT country, year, measure, count(*) AS n_rows,
    quantile_cont(value, 0.05::DOUBLE) AS p05, quantile_cont(value, 0.25::DOUBLE) AS p25,
    quantile_cont(value, 0.5::DOUBLE) AS p50, quantile_cont(value, 0.75::DOUBLE) AS p75,
    quantile_cont(value, 0.95::DOUBLE) AS p95
FROM (
    SELECT country, year, 'carbon' AS measure, ci_direct AS value FROM usable
    UNION ALL
    SELECT country, year, 'cfe', cfe_pct FROM usable
)
WHERE country <> ''
GROUP BY ALL
