SELECT area.level AS area_level, area.country, area.zone_id, period, count(*) AS n_rows,
    avg(ci_direct) AS carbon_mean, min(ci_direct) AS carbon_min, max(ci_direct) AS carbon_max,
    avg(cfe_pct) AS cfe_mean, min(cfe_pct) AS cfe_min, max(cfe_pct) AS cfe_max
FROM (
    SELECT *, unnest(['all', printf('%04d', year), month]) AS period
    FROM (
        SELECT year, month, ci_direct, cfe_pct,
            unnest([
                {level: 'all', country: '', zone_id: ''},
                {level: 'country', country: country, zone_id: ''},
                {level: 'zone', country: country, zone_id: zone_id}
            ]) AS area
        FROM zone_rows WHERE country <> ''
    )
)
GROUP BY ALL
