-- Every attempt at its month's closing rates.
SELECT
    attempt.*,
    own.eur_per_unit AS eur_per_unit_native,
    reporting.eur_per_unit AS eur_per_unit_reporting,
    (mrr_native * own.eur_per_unit)::DECIMAL(38, 12) AS mrr_eur,
    (mrr_eur * 1000000000000)::HUGEINT AS dividend,
    CASE WHEN reporting.eur_per_unit > 0 THEN (reporting.eur_per_unit * 1000000)::HUGEINT END AS divisor,
    ((2 * dividend + sign(dividend) * divisor) // (2 * divisor))::DECIMAL(38, 0) * 0.000001 AS mrr_reporting_currency
FROM recognized_attempts AS attempt
LEFT JOIN stg_fx_rates_monthly AS own ON own.currency = currency_native AND own.fx_month = recognition_month
LEFT JOIN stg_fx_rates_monthly AS reporting
    ON reporting.currency = reporting_currency AND reporting.fx_month = recognition_month
