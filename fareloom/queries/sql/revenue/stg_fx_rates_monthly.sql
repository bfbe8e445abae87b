-- The closing quote of each currency and month.
SELECT
    currency,
    date_trunc('month', rate_date)::DATE AS fx_month,
    first(eur_per_unit ORDER BY rate_date DESC, eur_per_unit DESC NULLS LAST) AS eur_per_unit
FROM stg_fx_rates
GROUP BY ALL
