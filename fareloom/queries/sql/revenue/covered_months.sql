-- Each charge with every month that it pays for.
SELECT *, (recognition_month + to_months(step::INTEGER))::DATE AS mrr_month
FROM (SELECT *, unnest(range(months)) AS step FROM distinct_charges)
