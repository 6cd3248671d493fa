SELECT zone_id, year, count(*) AS n_rows,
    CASE WHEN count(DISTINCT cfe_pct) = 1 THEN NULL WHEN count(DISTINCT ci_direct) = 1 THEN 0
        ELSE regr_slope(ci_direct, cfe_pct) END AS slope,
    CASE WHEN count(DISTINCT cfe_pct) = 1 THEN NULL
        WHEN count(DISTINCT ci_direct) = 1 THEN min(ci_direct)
        ELSE regr_intercept(ci_direct, cfe_pct) END AS intercept,
    CASE WHEN count(DISTINCT cfe_pct) > 1 AND count(DISTINCT ci_direct) > 1
        THEN corr(ci_direct, cfe_pct) END AS correlation
FROM zone_rows
GROUP BY zone_id, year
