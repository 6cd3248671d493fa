WITH times AS (
    SELECT country_code, month, ts, avg(ci_direct) AS carbon, avg(cfe_pct) AS cfe
    FROM usable GROUP BY ALL
)
SELECT other.country_code, other.month, count(*) AS n_times,
    avg(other.carbon) AS carbon_mean, avg(other.cfe) AS cfe_mean,
    avg(base.carbon) AS base_carbon_mean, avg(base.cfe) AS base_cfe_mean
FROM times other JOIN times base USING (ts)
WHERE base.country_code = 'IT' AND other.country_code <> 'IT'
GROUP BY ALL
