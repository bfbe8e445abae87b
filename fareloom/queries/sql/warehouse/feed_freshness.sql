-- Delays between event and landing.
SELECT
    client_code, event_month,
    count(*) AS deliveries,
    count(*) FILTER (landed_at >= event_month + INTERVAL 1 MONTH) AS landed_after_month,
    list(delay ORDER BY delay)[(deliveries + 1) // 2] AS median_delay,
    list(delay ORDER BY delay)[(deliveries * 19 + 19) // 20] AS p95_delay,
    max(delay) AS max_delay
FROM (
    SELECT
        client_code, landed_at, date_trunc('month', event_ts_utc)::DATE AS event_month,
        floor(epoch(landed_at - event_ts_utc))::BIGINT AS delay
    FROM stg_subscription_events
    JOIN renewal_lines USING (row_id)
    WHERE event_ts_utc IS NOT NULL
)
GROUP BY client_code, event_month
