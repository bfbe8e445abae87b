-- MRR per subscription, currency and month.
SELECT client_code, subscription_id, currency_native, mrr_month, count(*) AS charges, sum(mrr_native) AS mrr_native
FROM covered_months
WHERE mrr_month <= last_month
GROUP BY ALL
