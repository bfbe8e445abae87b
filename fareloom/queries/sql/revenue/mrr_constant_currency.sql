-- MRR at each month's own rates and at those of January 2024.
SELECT
    totals.*,
    round(mrr_native * own.eur_per_unit, 2)::DECIMAL(28, 2) AS mrr_eur,
    round(mrr_native * base.eur_per_unit, 2)::DECIMAL(28, 2) AS mrr_eur_constant,
    (mrr_eur - mrr_eur_constant)::DECIMAL(28, 2) AS fx_effect_eur
FROM (
    SELECT client_code, currency_native, mrr_month, sum(mrr_native) AS mrr_native FROM subscription_months GROUP BY ALL
) AS totals
LEFT JOIN stg_fx_rates_monthly AS own ON own.currency = currency_native AND own.fx_month = mrr_month
LEFT JOIN stg_fx_rates_monthly AS base ON base.currency = currency_native AND base.fx_month = '2024-01-01'
