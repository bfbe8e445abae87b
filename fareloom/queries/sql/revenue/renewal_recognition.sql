-- Successful renewals with their month and monthly amount.
SELECT
    row_id, client_code, client_name, reporting_currency, reporting_timezone, subscription_id, invoice_id,
    base_product, hub, event_ts_utc, recognition_date, recognition_month, billing_period, currency_native,
    amount_native, mrr_native
FROM recognized_attempts
WHERE is_success
