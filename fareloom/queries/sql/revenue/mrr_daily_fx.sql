-- Renewals at the latest usable quotes on or before their recognition date.
WITH quotes AS (
    SELECT currency, rate_date, max(eur_per_unit) AS rate FROM stg_fx_rates WHERE eur_per_unit IS NOT NULL GROUP BY ALL
),
rated AS (
    SELECT
        row_id, client_code, reporting_currency, currency_native, recognition_date, mrr_native, own.rate_date,
        own.rate AS eur_per_unit_native,
        reporting.rate AS eur_per_unit_reporting,
        (mrr_native * own.rate)::DECIMAL(38, 12) AS mrr_eur,
        (mrr_eur * 1000000000000)::HUGEINT AS dividend,
        CASE WHEN reporting.rate > 0 THEN (reporting.rate * 1000000)::HUGEINT END AS divisor
    FROM renewal_recognition
    ASOF LEFT JOIN quotes AS own ON own.currency = currency_native AND recognition_date >= own.rate_date
    ASOF LEFT JOIN quotes AS reporting
        ON reporting.currency = reporting_currency AND recognition_date >= reporting.rate_date
)
SELECT
    * EXCLUDE (dividend, divisor),
    ((2 * dividend + sign(dividend) * divisor) // (2 * divisor))::DECIMAL(38, 0) * 0.000001 AS mrr_reporting_currency
FROM rated
