-- The first arrival of each event id.
SELECT event.*
FROM stg_subscription_events AS event
JOIN renewal_lines USING (row_id)
QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY landed_at, row_id) = 1
