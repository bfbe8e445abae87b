-- Monthly recurring revenue in euros, over all tenants.
SELECT recognition_month, sum(mrr_eur) AS mrr_eur FROM $analytics.fct_mrr_alloc GROUP BY recognition_month
