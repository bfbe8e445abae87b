-- Successful payments that name a subscription and the days they pay for.
SELECT *
FROM events_deduplicated
WHERE is_success AND client_code IS NOT NULL AND subscription_id IS NOT NULL AND quota_from_date <= quota_to_date
