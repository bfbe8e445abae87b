-- The columns whose values must not repeat.
SELECT *
FROM (VALUES
    ('stg_clients', 'client_code'),
    ('dim_client', 'client_code'),
    ('stg_subscription_events', 'event_id'),
    ('dim_bookings', 'booking_sk')
) AS keys (model, column_name)
