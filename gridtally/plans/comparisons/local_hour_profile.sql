SELECT countries.country_code,
    isodow(ts + to_minutes(utc_offset_minutes)) >= 6 AS is_weekend,
    hour(ts + to_minutes(utc_offset_minutes))::INT AS local_hour,
    count(*) AS n_rows,
    avg(ci_direct) AS carbon_mean, min(ci_direct) AS carbon_min, max(ci_direct) AS carbon_max,
    avg(cfe_pct) AS cfe_mean, min(cfe_pct) AS cfe_min, max(cfe_pct) AS cfe_max
FROM usable JOIN countries USING (country)
WHERE country <> ''
GROUP BY ALL
