-- The bridge from opening to closing MRR.
WITH this_month AS (
    SELECT
        client_code, subscription_id, currency_native, mrr_month, mrr_native AS closing,
        mrr_month = min(mrr_month) OVER (PARTITION BY client_code, subscription_id, currency_native) AS is_first
    FROM subscription_months
),
month_before AS (
    SELECT
        client_code, subscription_id, currency_native, (mrr_month + INTERVAL 1 MONTH)::DATE AS mrr_month,
        mrr_native AS opening
    FROM subscription_months
)
SELECT
    client_code, currency_native, mrr_month,
    coalesce(sum(opening), 0) AS opening_mrr,
    coalesce(sum(closing) FILTER (is_first), 0) AS new_mrr,
    coalesce(sum(closing) FILTER (opening IS NULL AND NOT is_first), 0) AS reactivated_mrr,
    coalesce(sum(closing - opening) FILTER (closing > opening), 0) AS expansion_mrr,
    coalesce(sum(opening - closing) FILTER (closing < opening), 0) AS contraction_mrr,
    coalesce(sum(opening) FILTER (closing IS NULL), 0) AS churned_mrr,
    coalesce(sum(closing), 0) AS closing_mrr
FROM this_month
FULL JOIN month_before USING (client_code, subscription_id, currency_native, mrr_month)
WHERE mrr_month <= (SELECT max(mrr_month) FROM subscription_months)
GROUP BY ALL
