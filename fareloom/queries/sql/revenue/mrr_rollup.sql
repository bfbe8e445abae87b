-- MRR at four levels of detail.
SELECT
    (3 - grouping(client_code) - grouping(billing_period) - grouping(base_product))::INTEGER AS detail_level,
    recognition_month, client_code, billing_period, base_product,
    count(*) AS fact_rows,
    count(DISTINCT [client_code, subscription_id]) FILTER (client_code || subscription_id IS NOT NULL) AS subscriptions,
    sum(mrr_eur) AS mrr_eur
FROM fct_mrr_alloc
GROUP BY recognition_month, ROLLUP (client_code, billing_period, base_product)
