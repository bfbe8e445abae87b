-- A least-squares line through twelve zero-filled months, extended by three.
WITH history AS (
    SELECT client_code, currency_native, last_month, date_diff('month', last_month, mrr_month) AS x, mrr_native AS y
    FROM covered_months
    WHERE x BETWEEN -11 AND 0
),
filled AS (
    SELECT client_code, currency_native, last_month, x, sum(y) AS y
    FROM (
        SELECT * FROM history
        UNION ALL
        SELECT DISTINCT client_code, currency_native, last_month, unnest(range(-11, 1)), 0 FROM history
    )
    GROUP BY ALL
),
fitted AS (
    SELECT client_code, currency_native, last_month, regr_intercept(y, x) AS level, regr_slope(y, x) AS slope
    FROM filled
    GROUP BY ALL
)
SELECT
    client_code, currency_native,
    (last_month + to_months(ahead))::DATE AS forecast_month,
    if(level + slope * ahead < 0.005, 0, level + slope * ahead) AS forecast_mrr
FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM fitted)
