-- Each tenant's monthly recurring revenue in its own reporting currency.
SELECT client_code, client_name, reporting_currency, recognition_month, sum(mrr_reporting_currency) AS mrr_reporting_currency
FROM $analytics.fct_mrr_alloc
GROUP BY client_code, client_name, reporting_currency, recognition_month
