WITH blocked AS (
    SELECT business_id, count(*) AS dates, sum(daily_compensation_ils) AS total
    FROM gold_daily_compensation
    GROUP BY ALL
)
SELECT business_id, CASE
        WHEN is_municipal THEN 'MUNICIPAL_HOLDER'
        WHEN NOT is_payable THEN 'NO_STREET'
        WHEN NOT spatial_match_available THEN 'NO_SEGMENT_MATCH'
        WHEN dates IS NULL THEN 'SEGMENT_NEVER_BLOCKED'
        ELSE 'NO_USABLE_AREA'
    END AS reason,
    coalesce(dates, 0) AS blocked_days, coalesce(total, 0) AS withheld_ils
FROM flagged_businesses
JOIN silver_businesses USING (business_id)
LEFT JOIN blocked USING (business_id)
WHERE business_id NOT IN (SELECT business_id FROM gold_payout_precision WHERE payout_ils > 0)
