WITH exposed AS (
    SELECT DISTINCT business_id, payout_ils, date
    FROM flagged_businesses
    JOIN nearby_segments USING (business_id)
    JOIN (SELECT DISTINCT segment_id, affected_date AS date FROM gold_impacted_segments)
        USING (segment_id)
    WHERE is_payable AND distance_m <= 50
)
SELECT business_id, count(*) AS missed_days, min(date) AS first_missed_date,
    sum(payout_ils) AS missed_ils
FROM exposed ANTI JOIN gold_payout_precision USING (business_id, date)
GROUP BY ALL
