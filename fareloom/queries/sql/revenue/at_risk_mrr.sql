-- Failed attempts valued as if they had succeeded.
SELECT
    client_code, reporting_currency, recognition_month,
    count(*) AS failed_events,
    count(DISTINCT subscription_id) AS subscriptions,
    sum(mrr_eur) AS at_risk_eur,
    sum(mrr_reporting_currency) AS at_risk_reporting_currency
FROM valued_attempts
WHERE NOT is_success
GROUP BY ALL
