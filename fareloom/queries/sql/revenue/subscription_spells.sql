-- Spells found day by day: consecutive covered days keep a constant distance to their rank.
WITH days AS (
    SELECT client_code, subscription_id, row_id, quota_from_date + step::INTEGER AS day
    FROM (SELECT *, unnest(range(quota_to_date - quota_from_date + 1)) AS step FROM paid_periods)
),
spells AS (
    SELECT
        client_code, subscription_id,
        min(day) AS spell_start, max(day) AS spell_end, count(DISTINCT row_id) AS renewals
    FROM (
        SELECT *, day - (dense_rank() OVER (PARTITION BY client_code, subscription_id ORDER BY day))::INTEGER AS spell
        FROM days
    )
    GROUP BY client_code, subscription_id, spell
)
SELECT *, (spell_start - lag(spell_end) OVER in_order - 1)::INTEGER AS lapse_days
FROM spells
WINDOW in_order AS (PARTITION BY client_code, subscription_id ORDER BY spell_start)
