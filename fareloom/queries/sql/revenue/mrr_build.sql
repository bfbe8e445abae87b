-- Consolidated MRR.
SELECT recognition_month, sum(mrr_eur) AS mrr_eur FROM valued_attempts WHERE is_success GROUP BY ALL
