-- A stream that has caught up holds what the full build does.
SELECT * FROM stg_subscription_events
