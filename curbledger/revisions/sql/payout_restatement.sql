SELECT business_id, date, CASE
        WHEN earlier.payout_ils IS NULL THEN 'added'
        WHEN later.payout_ils IS NULL THEN 'withdrawn'
        WHEN abs(later.payout_ils - earlier.payout_ils) > 0.005 THEN 'repriced'
    END AS change,
    earlier.payout_ils AS old_ils, later.payout_ils AS new_ils,
    coalesce(new_ils, 0) - coalesce(old_ils, 0) AS delta_ils
FROM {{gold_payout_precision street_closures=timely_closures business_features=timely_features}}
    AS earlier
FULL JOIN gold_payout_precision AS later USING (business_id, date)
WHERE change IS NOT NULL
