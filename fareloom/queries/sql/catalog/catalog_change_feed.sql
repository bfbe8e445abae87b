-- Prices and quotas that differ from the preceding version.
WITH stated AS (
    SELECT row_id, [item_name, 'PRICE', currency, billing_period] AS subject, list_price::DECIMAL(21, 2) AS value
    FROM list_prices
    UNION ALL
    SELECT row_id, [item_name, 'QUOTA'], max(quota_limit)
    FROM stg_catalog_items
    WHERE item_name IS NOT NULL
    GROUP BY ALL
),
inherited AS (
    SELECT version.row_id, subject, value
    FROM ordered_versions AS version
    JOIN stated ON stated.row_id = previous_row_id
)
SELECT
    hub, row_id, effective_date,
    subject[1] AS item_name, subject[2] AS attribute, subject[3] AS currency, subject[4] AS billing_period,
    inherited.value AS previous_value, stated.value AS current_value,
    if(current_value IS NULL, 'REMOVED', if(previous_value IS NULL, 'ADDED', 'CHANGED')) AS change_type
FROM stated
FULL JOIN inherited USING (row_id, subject)
JOIN ordered_versions USING (row_id)
WHERE previous_row_id IS NOT NULL AND previous_value IS DISTINCT FROM current_value
