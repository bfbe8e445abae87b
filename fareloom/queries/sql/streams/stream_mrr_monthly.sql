-- Revenue per tenant and month, once all events and quotes have arrived.
SELECT
    client_code, recognition_month,
    count(*) AS fact_rows, count(*) - count(mrr_eur) AS unconverted_rows, sum(mrr_eur) AS mrr_eur
FROM fct_mrr_alloc
GROUP BY ALL
