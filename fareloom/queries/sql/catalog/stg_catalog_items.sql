-- Plans per version.
SELECT
    * EXCLUDE (item),
    item ->> 'name' AS item_name,
    item ->> 'prettyName' AS item_pretty_name,
    MAP {'true': true, 'false': false}[item ->> 'visible'] AS visible,
    item ->> 'product' AS product_code,
    item ->> 'priceList' AS price_list,
    try_cast(regexp_extract(item ->> '$.quota.limit', '^-?\d+$') AS BIGINT) AS quota_limit,
    nullif((item -> 'phases')::VARCHAR, 'null') AS phases
FROM item_documents
