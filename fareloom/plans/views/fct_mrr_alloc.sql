-- Each successful renewal's monthly amount in its own currency, in euros and in the tenant's currency.
WITH tenants AS (
    SELECT *, if(
        reporting_timezone RLIKE r'\A[A-Za-z][\w/+-]*\z'
            AND try_cast('2000-01-01 00:00:00 ' || reporting_timezone AS TIMESTAMP_LTZ) IS NOT NULL,
        reporting_timezone, NULL
    ) AS known_zone
    FROM $staging.stg_clients
), renewals AS (
    SELECT
        row_id, client_code, client_name, reporting_currency, reporting_timezone, subscription_id, invoice_id, base_product,
        CASE
            WHEN billing_period_hint IN ('MONTHLY', 'QUARTERLY', 'ANNUAL') THEN billing_period_hint
            WHEN datediff(quota_to_date, quota_from_date) BETWEEN $quarterly_days THEN 'QUARTERLY'
            WHEN datediff(quota_to_date, quota_from_date) BETWEEN $annual_days THEN 'ANNUAL'
            ELSE 'MONTHLY'
        END AS billing_period,
        trunc(
            coalesce(quota_from_date, paid_from_date, invoice_date, date(convert_timezone('UTC', known_zone, event_ts_utc))), 'month'
        ) AS recognition_month,
        currency_native, amount_native,
        try_cast(
            amount_native / CAST(decode(billing_period, 'ANNUAL', 12, 'QUARTERLY', 3, 1) AS DECIMAL(2, 0)) AS DECIMAL(19, 6)
        ) AS mrr_native
    FROM $staging.stg_subscription_events LEFT JOIN tenants USING (client_code)
    WHERE is_success
)
SELECT
    renewals.*,
    CAST(mrr_native * native.eur_per_unit AS DECIMAL(38, 12)) AS mrr_eur,
    CAST(try_divide(mrr_eur, if(reporting.eur_per_unit > 0, reporting.eur_per_unit, NULL)) AS DECIMAL(38, 6))
        AS mrr_reporting_currency,
    native.eur_per_unit AS eur_per_unit_native,
    reporting.eur_per_unit AS eur_per_unit_reporting
FROM renewals
LEFT JOIN $staging.stg_fx_rates_monthly AS native ON native.currency = currency_native AND native.fx_month = recognition_month
LEFT JOIN $staging.stg_fx_rates_monthly AS reporting
    ON reporting.currency = reporting_currency AND reporting.fx_month = recognition_month
