-- MRR per tenant, in its own currency.
SELECT
    client_code, client_name, reporting_currency, recognition_month,
    sum(mrr_reporting_currency) AS mrr_reporting_currency
FROM valued_attempts
WHERE is_success
GROUP BY ALL
