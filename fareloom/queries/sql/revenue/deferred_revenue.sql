-- Billed, earned and deferred revenue.
SELECT
    *,
    sum(billed - earned) OVER (PARTITION BY client_code, currency_native ORDER BY revenue_month) AS deferred_balance
FROM (
    SELECT
        client_code, currency_native, mrr_month AS revenue_month,
        sum(if(step = 0, amount_native, 0))::DECIMAL(38, 6) AS billed,
        sum(if(step = months - 1, amount_native - step::INTEGER * mrr_native, mrr_native)) AS earned
    FROM covered_months
    GROUP BY ALL
)
