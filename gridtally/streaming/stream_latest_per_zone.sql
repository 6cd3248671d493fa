SELECT zone_id, ts, received_at, message_id, ci_direct, cfe_pct, is_estimated
FROM zone_messages
QUALIFY row_number() OVER (
    PARTITION BY zone_id ORDER BY ts DESC, received_at DESC, message_id DESC) = 1
