-- Each booking's price, once. The price is rounded as written, not as its nearest double.
SELECT priced.*, try_cast(price_total::DECIMAL(38, 2) * eur_per_unit AS DECIMAL(18, 2)) AS total_eur
FROM (
    SELECT booking_id, booking_month, currency, try_cast(sent.price_total::VARCHAR AS DECIMAL(18, 2)) AS price_total
    FROM latest_deliveries AS sent
    WINDOW dearest AS (PARTITION BY booking_id ORDER BY sent.price_total DESC NULLS LAST, currency NULLS LAST)
    QUALIFY row_number() OVER dearest = 1
) AS priced
LEFT JOIN stg_fx_rates_monthly AS rate ON rate.currency = priced.currency AND fx_month = booking_month
