SELECT model, grouping(month, closure_category, business_usage)::INT AS level,
    month, closure_category, business_usage, count(*) AS business_days,
    count(DISTINCT business_id) AS businesses, count(*) FILTER (is_capped) AS capped_days,
    sum(payout_ils) AS total_ils
FROM (SELECT *, month(date)::INT AS month FROM all_payouts)
GROUP BY model, CUBE (month, closure_category, business_usage)
