-- The price comparison of each hub's two latest versions.
WITH aged AS (
    SELECT age, hub, item_name, currency, billing_period, amount
    FROM stg_catalog_prices
    JOIN ordered_versions USING (hub, catalog_hash)
)
SELECT
    hub, item_name, currency, billing_period, earlier.amount AS previous_amount, later.amount AS current_amount,
    CASE
        WHEN current_amount IS NULL THEN 'REMOVED'
        WHEN previous_amount IS NULL THEN 'ADDED'
        ELSE if(previous_amount = current_amount, 'UNCHANGED', 'CHANGED')
    END AS change_type
FROM (FROM aged WHERE age = 2) AS earlier
FULL JOIN (FROM aged WHERE age = 1) AS later USING (hub, item_name, currency, billing_period)
