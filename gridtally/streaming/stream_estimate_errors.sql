SELECT estimate.message_id AS estimate_id, measured.message_id AS measurement_id, zone_id, ts,
    estimate.estimation_method, estimate.ci_direct AS estimated_carbon,
    measured.ci_direct AS measured_carbon, abs(estimate.ci_direct - measured.ci_direct) AS abs_error
FROM zone_messages estimate JOIN zone_messages measured USING (zone_id, ts)
WHERE estimate.is_estimated AND NOT measured.is_estimated
    AND measured.received_at BETWEEN estimate.received_at AND estimate.received_at + INTERVAL 72 HOUR
