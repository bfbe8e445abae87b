-- Subscriptions covered in one month and not in the next.
WITH opening AS (
    SELECT
        *,
        (mrr_month + INTERVAL 1 MONTH)::DATE AS churn_month,
        NOT EXISTS (
            SELECT 1
            FROM subscription_months AS later
            WHERE later.client_code = earlier.client_code
                AND later.subscription_id = earlier.subscription_id
                AND later.mrr_month = earlier.mrr_month + INTERVAL 1 MONTH
        ) AS churns
    FROM subscription_months AS earlier
    WHERE mrr_month < (SELECT max(mrr_month) FROM subscription_months)
)
SELECT
    client_code, churn_month,
    count(DISTINCT subscription_id) AS opening_subscriptions,
    count(DISTINCT subscription_id) FILTER (churns) AS churned_subscriptions,
    churned_subscriptions / opening_subscriptions AS churn_rate,
    coalesce(sum(mrr_native * eur_per_unit) FILTER (churns), 0) AS churned_mrr_eur
FROM opening
LEFT JOIN stg_fx_rates_monthly ON currency = currency_native AND fx_month = mrr_month
GROUP BY client_code, churn_month
