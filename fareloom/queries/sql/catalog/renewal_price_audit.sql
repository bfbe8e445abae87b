-- Charges against the list price in force.
SELECT
    row_id, client_code, charge.hub, base_product, currency_native, amount_native, list_price,
    (amount_native - list_price)::DECIMAL(19, 2) AS difference,
    coalesce(['BELOW', 'MATCH', 'ABOVE'][sign(difference) + 2], 'NO_PRICE') AS outcome
FROM distinct_charges AS charge
LEFT JOIN catalog_price_history AS price
    ON price.hub = charge.hub
    AND item_name = base_product
    AND currency = currency_native
    AND price.billing_period = charge.billing_period
    AND event_ts_utc >= valid_from
    AND event_ts_utc < coalesce(valid_to, 'infinity')
