SELECT 'assignment' AS model, * FROM gold_payout_assignment
UNION ALL
SELECT 'precision', * FROM gold_payout_precision
