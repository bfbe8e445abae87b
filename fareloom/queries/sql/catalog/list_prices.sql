-- A version's greatest amount for each complete price key.
SELECT row_id, item_name, currency, billing_period, max(amount) AS list_price
FROM stg_catalog_prices
WHERE item_name || currency || billing_period || amount IS NOT NULL
GROUP BY ALL
