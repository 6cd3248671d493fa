WITH calendar AS (
    SELECT zone_id,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS start
    FROM zone_months GROUP BY zone_id
)
SELECT calendar.zone_id, strftime(start, '%Y_%m') AS month,
    (24 * day(last_day(start)))::INT AS expected_hours,
    count(DISTINCT date_trunc('hour', ts))::INT AS covered_hours,
    count(ts) - covered_hours AS surplus_rows,
    covered_hours::DOUBLE / expected_hours AS completeness
FROM calendar
LEFT JOIN zone_rows ON zone_rows.zone_id = calendar.zone_id AND date_trunc('month', ts) = start
GROUP BY calendar.zone_id, start
