-- Every attempt, successful or not, with its month and monthly amount.
-- DuckDB divides decimals as doubles, so amounts are divided as whole millionths.
SELECT
    event.*, tenant.client_name, tenant.reporting_currency, tenant.reporting_timezone,
    timezone(zone.name, timezone('UTC', event_ts_utc))::DATE AS local_date,
    coalesce(quota_from_date, paid_from_date, invoice_date, local_date) AS recognition_date,
    date_trunc('month', recognition_date)::DATE AS recognition_month,
    quota_to_date - quota_from_date AS quota_days,
    coalesce(
        MAP {'MONTHLY': 1, 'QUARTERLY': 3, 'ANNUAL': 12}[billing_period_hint],
        if(quota_days BETWEEN 80 AND 100, 3, if(quota_days BETWEEN 360 AND 370, 12, 1))
    ) AS months,
    MAP {1: 'MONTHLY', 3: 'QUARTERLY', 12: 'ANNUAL'}[months] AS billing_period,
    (amount_native::DECIMAL(38, 2) * 1000000)::HUGEINT AS millionths,
    ((2 * millionths + sign(millionths) * months) // (2 * months))::DECIMAL(30, 0) * 0.000001 AS monthly,
    try_cast(monthly AS DECIMAL(19, 6)) AS mrr_native
FROM stg_subscription_events AS event
LEFT JOIN stg_clients AS tenant ON tenant.client_code = event.client_code
LEFT JOIN pg_timezone_names() AS zone ON zone.name = tenant.reporting_timezone
