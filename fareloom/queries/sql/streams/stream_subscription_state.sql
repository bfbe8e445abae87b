-- Payment standing per subscription.
SELECT
    client_code, subscription_id, last_paid_at,
    max(quota_to_date) FILTER (is_success) AS paid_through,
    count(DISTINCT event_id) FILTER (NOT is_success AND event_ts_utc > coalesce(last_paid_at, '-infinity'))
        AS open_failures,
    if(open_failures > 0, 'AT_RISK', 'PAID') AS standing
FROM (
    SELECT *, max(event_ts_utc) FILTER (is_success) OVER (PARTITION BY client_code, subscription_id) AS last_paid_at
    FROM stg_subscription_events
    WHERE event_id || client_code || subscription_id || is_success || event_ts_utc IS NOT NULL
)
GROUP BY client_code, subscription_id, last_paid_at
