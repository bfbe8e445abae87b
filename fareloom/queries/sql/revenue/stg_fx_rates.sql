-- Daily quotes.
SELECT row_id, rate_date, currency, eur_per_unit FROM accepted_fx_lines WHERE rate_date IS NOT NULL
