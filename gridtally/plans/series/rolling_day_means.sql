SELECT zone_id, ts,
    count(*) OVER one_day AS n_day,
    avg(ci_direct) OVER one_day AS carbon_day_mean,
    max(ci_direct) OVER one_day AS carbon_day_max,
    avg(cfe_pct) OVER one_day AS cfe_day_mean,
    count(*) OVER one_week AS n_week,
    avg(ci_direct) OVER one_week AS carbon_week_mean
FROM readings
WINDOW
    one_day AS (PARTITION BY zone_id ORDER BY epoch_us(ts) RANGE 24 * 3600000000 - 1 PRECEDING),
    one_week AS (PARTITION BY zone_id ORDER BY epoch_us(ts) RANGE 168 * 3600000000 - 1 PRECEDING)
