-- Needed rates that are missing or unusable.
SELECT
    rate_role, need.currency, recognition_month,
    CASE
        WHEN need.currency IS NULL THEN 'NO_CURRENCY'
        WHEN recognition_month IS NULL THEN 'NO_MONTH'
        WHEN fx_month IS NULL THEN 'NO_QUOTE'
        ELSE 'UNUSABLE_RATE'
    END AS reason,
    count(*) AS fact_rows, count(DISTINCT client_code) AS tenants, sum(amount) AS mrr_native
FROM (
    SELECT 'NATIVE' AS rate_role, currency_native AS currency, recognition_month, client_code, mrr_native AS amount
    FROM fct_mrr_alloc
    UNION ALL
    SELECT 'REPORTING', reporting_currency, recognition_month, client_code, NULL FROM fct_mrr_alloc
) AS need
LEFT JOIN stg_fx_rates_monthly AS rate ON rate.currency = need.currency AND fx_month = recognition_month
WHERE coalesce(eur_per_unit, 0) <= 0
GROUP BY ALL
