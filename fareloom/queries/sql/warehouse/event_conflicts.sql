-- Event ids with more than one value in a field that matters.
SELECT
    event_id,
    count(*) AS deliveries,
    concat_ws(
        ',',
        if(count(DISTINCT is_success) > 1, 'is_success', NULL),
        if(count(DISTINCT client_code) > 1, 'client_code', NULL),
        if(count(DISTINCT subscription_id) > 1, 'subscription_id', NULL),
        if(count(DISTINCT currency_native) > 1, 'currency_native', NULL),
        if(count(DISTINCT amount_native) > 1, 'amount_native', NULL),
        if(count(DISTINCT event_ts_utc) > 1, 'event_ts_utc', NULL)
    ) AS fields,
    min(amount_native) AS least_amount,
    max(amount_native) AS greatest_amount
FROM stg_subscription_events
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING fields <> ''
