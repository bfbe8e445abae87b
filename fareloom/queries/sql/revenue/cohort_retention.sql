-- Cohorts by age, empty ages included.
WITH members AS (
    SELECT *, min(mrr_month) OVER (PARTITION BY client_code, subscription_id, currency_native) AS cohort_month
    FROM subscription_months
),
cells AS (
    SELECT
        client_code, currency_native, cohort_month, date_diff('month', cohort_month, mrr_month) AS age,
        count(*) AS series, sum(mrr_native) AS mrr
    FROM members
    GROUP BY ALL
),
grid AS (
    SELECT
        client_code, currency_native, cohort_month, series AS cohort_size, mrr AS starting_mrr,
        unnest(range(1 + date_diff('month', cohort_month, (SELECT max(mrr_month) FROM members)))) AS age
    FROM cells
    WHERE cells.age = 0
)
SELECT
    client_code, currency_native, cohort_month, age::INTEGER AS age_months, cohort_size,
    coalesce(series, 0) AS active,
    coalesce(mrr, 0) AS mrr_native,
    CASE WHEN starting_mrr > 0 THEN mrr_native / starting_mrr END AS net_retention
FROM grid
LEFT JOIN cells USING (client_code, currency_native, cohort_month, age)
