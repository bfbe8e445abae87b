-- Failures paired with the successes of the next fourteen days.
SELECT
    failed.row_id AS failed_row_id, paid.row_id AS paid_row_id, client_code, invoice_id,
    failed.event_ts_utc AS failed_at, paid.event_ts_utc AS paid_at
FROM stg_subscription_events AS failed
JOIN stg_subscription_events AS paid USING (client_code, invoice_id)
WHERE NOT failed.is_success AND paid.is_success AND paid_at BETWEEN failed_at AND failed_at + INTERVAL 14 DAY
