-- Failure rates over seven days from every midnight.
SELECT
    client_code, period_start,
    count(*) AS attempts, count(*) FILTER (NOT is_success) AS failures, failures / attempts AS failure_rate
FROM (
    SELECT *, date_trunc('day', event_ts_utc)::TIMESTAMP - to_days(unnest(range(7))::INTEGER) AS period_start
    FROM (SELECT DISTINCT event_id, client_code, is_success, event_ts_utc FROM stg_subscription_events)
    WHERE COLUMNS(*) IS NOT NULL
)
GROUP BY client_code, period_start
