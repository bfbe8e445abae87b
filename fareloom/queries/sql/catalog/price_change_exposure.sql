-- Price changes and the subscriptions they reach.
SELECT
    change.hub, change.row_id, effective_date, item_name, currency, change.billing_period,
    previous_value::DECIMAL(18, 2) AS previous_price,
    current_value::DECIMAL(18, 2) AS current_price,
    count(DISTINCT [client_code, subscription_id]) FILTER (client_code IS NOT NULL) AS subscriptions,
    (subscriptions * (current_value - previous_value))::DECIMAL(38, 2) AS billing_change
FROM catalog_change_feed AS change
LEFT JOIN covered_months AS covered
    ON covered.hub = change.hub
    AND base_product = item_name
    AND currency_native = currency
    AND covered.billing_period = change.billing_period
    AND mrr_month = date_trunc('month', effective_date)
WHERE attribute = 'PRICE' AND change_type = 'CHANGED' AND effective_date IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, previous_value, current_value
