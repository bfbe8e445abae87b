-- The columns that must not be null.
SELECT model, unnest(string_split(names, ' ')) AS column_name
FROM (VALUES
    ('stg_bookings', 'booking_id passenger_name origin destination flight_number departure_date source_system'),
    ('stg_clients', 'client_code reporting_timezone reporting_currency'),
    ('stg_fx_rates', 'rate_date currency eur_per_unit'),
    ('stg_fx_rates_monthly', 'fx_month currency eur_per_unit'),
    ('stg_subscription_events', 'event_id is_success client_code subscription_id'),
    ('stg_subscription_events', 'currency_native amount_native event_ts_utc'),
    ('dim_bookings', 'booking_sk booking_id source_system'),
    ('dim_client', 'client_code reporting_timezone reporting_currency'),
    ('fct_mrr_alloc', 'client_code subscription_id recognition_month billing_period'),
    ('fct_mrr_alloc', 'currency_native mrr_native mrr_eur'),
    ('mart_customer__mrr_monthly', 'client_code recognition_month'),
    ('mart_internal__mrr_monthly_eur', 'recognition_month')
) AS required (model, names)
