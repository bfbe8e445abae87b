-- The revenue fact.
SELECT
    row_id, client_code, client_name, reporting_currency, reporting_timezone, subscription_id, invoice_id,
    base_product, billing_period, recognition_month, currency_native, amount_native, mrr_native, mrr_eur,
    mrr_reporting_currency, eur_per_unit_native, eur_per_unit_reporting
FROM valued_attempts
WHERE is_success
