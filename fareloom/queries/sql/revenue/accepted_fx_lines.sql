-- Rate lines whose date and rate are readable or absent.
SELECT
    row_id,
    landed_at,
    try_cast(regexp_extract(body ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE) AS rate_date,
    body ->> 'currency' AS currency,
    try_cast(regexp_extract(body ->> 'eur_per_unit', '^[-+.\deE]+$') AS DECIMAL(18, 6)) AS eur_per_unit
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM fx_lines)
WHERE json_type(body) = 'OBJECT'
    AND ((body ->> 'date') IS NULL) = (rate_date IS NULL)
    AND ((body ->> 'eur_per_unit') IS NULL) = (eur_per_unit IS NULL)
