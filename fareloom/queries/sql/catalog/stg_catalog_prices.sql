-- Prices per version, plan and phase.
SELECT
    row_id, hub, catalog_hash, item_name,
    phase ->> 'billingPeriod' AS billing_period,
    regexp_extract(price, '^[^ ]*') AS currency,
    try_cast(regexp_extract(price, '^[^ ]* ([-+.\deE]+)( |$)', 1) AS DECIMAL(18, 2)) AS amount
FROM (
    SELECT *, unnest(json_extract_string(phase, '$.recurringPrice.prices[*]')) AS price
    FROM (SELECT *, unnest(json_extract(phases, '$[*]')) AS phase FROM stg_catalog_items)
)
