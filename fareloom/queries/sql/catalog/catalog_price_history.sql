-- Runs of consecutive versions with one list price.
WITH in_force AS (
    SELECT *, row_number() OVER by_date AS step, lead(effective_date) OVER by_date AS replaced_at
    FROM (
        SELECT hub, effective_date, arg_min(row_id, age) AS row_id
        FROM ordered_versions
        WHERE effective_date IS NOT NULL
        GROUP BY ALL
    )
    WINDOW by_date AS (PARTITION BY hub ORDER BY effective_date)
)
SELECT
    hub, item_name, currency, billing_period,
    min(effective_date) AS valid_from, last(replaced_at ORDER BY step) AS valid_to, list_price
FROM (
    SELECT *, step - row_number() OVER at_this_price AS run
    FROM in_force
    JOIN list_prices USING (row_id)
    WINDOW at_this_price AS (PARTITION BY hub, item_name, currency, billing_period, list_price ORDER BY step)
)
GROUP BY hub, item_name, currency, billing_period, list_price, run
