-- Pairs of positive charges with a common day.
SELECT
    a.row_id AS first_row_id, b.row_id AS second_row_id, client_code, subscription_id,
    greatest(a.quota_from_date, b.quota_from_date) AS overlap_start,
    (least(a.quota_to_date, b.quota_to_date) - overlap_start + 1)::INTEGER AS overlap_days,
    coalesce(a.invoice_id = b.invoice_id, false) AS same_invoice
FROM paid_periods AS a
JOIN paid_periods AS b USING (client_code, subscription_id)
WHERE a.row_id < b.row_id AND a.amount_native > 0 AND b.amount_native > 0 AND overlap_days > 0
