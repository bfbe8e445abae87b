-- Every price with its version, and every version without prices.
SELECT
    row_id, versions.hub, effective_date, detected_ts, age = 1 AS is_current, coalesce(items, 0) AS items,
    item_name, billing_period, currency, amount
FROM ordered_versions AS versions
LEFT JOIN (SELECT row_id, count(*) AS items FROM stg_catalog_items GROUP BY ALL) USING (row_id)
LEFT JOIN stg_catalog_prices USING (row_id)
