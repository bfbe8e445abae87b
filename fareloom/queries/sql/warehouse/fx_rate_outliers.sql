-- Quotes more than twice above or below the median of the daily lows within a week of them.
WITH daily AS (
    SELECT currency, rate_date AS day, min(eur_per_unit) AS lowest FROM stg_fx_rates WHERE eur_per_unit > 0 GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER closing = 1 AS values_month
    FROM stg_fx_rates
    WINDOW closing AS (
        PARTITION BY currency, date_trunc('month', rate_date) ORDER BY rate_date DESC, eur_per_unit DESC NULLS LAST
    )
)
SELECT row_id, currency, rate_date, eur_per_unit, quantile_disc(lowest, 0.5) AS typical_rate, values_month
FROM ranked
JOIN daily USING (currency)
WHERE eur_per_unit > 0 AND abs(day - rate_date) <= 7
GROUP BY row_id, currency, rate_date, eur_per_unit, values_month
HAVING eur_per_unit > 2 * typical_rate OR 2 * eur_per_unit < typical_rate
