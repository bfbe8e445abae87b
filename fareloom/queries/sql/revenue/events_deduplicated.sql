-- The earliest delivery of each event id.
SELECT *, CASE WHEN event_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY event_id) END AS deliveries
FROM stg_subscription_events
QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY event_ts_utc NULLS LAST, row_id) = 1
