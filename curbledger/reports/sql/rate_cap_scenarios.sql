SELECT model, rate_ils, cap_ils,
    coalesce(sum(least(cap_ils, shetach * rate_ils)) FILTER (shetach IS NOT NULL), 0) AS total_ils,
    count(*) FILTER (shetach * rate_ils >= cap_ils) AS capped_days,
    count(DISTINCT business_id) FILTER (shetach * rate_ils >= cap_ils) AS capped_businesses,
    sum(greatest(0, shetach * rate_ils - cap_ils)) AS saved_by_cap_ils
FROM payout_models LEFT JOIN all_payouts USING (model),
    unnest([50, 100, 150]) AS rates (rate_ils),
    unnest([5000, 10000, 20000]) AS caps (cap_ils)
GROUP BY model, rate_ils, cap_ils
