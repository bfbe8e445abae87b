-- Kaplan-Meier curves. A lifetime ends with the first covered month whose successor is uncovered.
WITH lifetimes AS (
    SELECT
        client_code,
        list(DISTINCT mrr_month) AS months,
        list_min([month FOR month IN months IF NOT list_contains(months, (month + INTERVAL 1 MONTH)::DATE)]) AS final,
        (date_diff('month', min(mrr_month), final) + 1)::INTEGER AS lifetime_months
    FROM subscription_months
    GROUP BY client_code, subscription_id
),
counts AS (
    SELECT
        client_code, lifetime_months,
        (sum(count(*)) OVER (PARTITION BY client_code ORDER BY lifetime_months DESC))::BIGINT AS at_risk,
        count(*) FILTER (final < (SELECT max(mrr_month) FROM subscription_months)) AS ended,
        count(*) FILTER (final = (SELECT max(mrr_month) FROM subscription_months)) AS running
    FROM lifetimes
    GROUP BY client_code, lifetime_months
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY client_code ORDER BY lifetime_months) AS survival
FROM counts
