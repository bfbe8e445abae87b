-- The columns that may hold only certain values.
SELECT *
FROM (VALUES
    ('stg_clients', 'reporting_currency', ['EUR', 'USD', 'GBP', 'MXN', 'SAR']),
    ('stg_subscription_events', 'event_name', ['SubscriptionRenewedEvent', 'SubscriptionRenewalFailedEvent']),
    ('fct_mrr_alloc', 'billing_period', ['MONTHLY', 'QUARTERLY', 'ANNUAL'])
) AS lists (model, column_name, allowed)
