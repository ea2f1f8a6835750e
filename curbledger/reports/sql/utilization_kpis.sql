SELECT IF(grouping(business_usage) = 1, 'all', 'usage') AS scope, business_usage,
    count(*) AS businesses, count(*) FILTER (shetach >= 100) AS capped_businesses,
    count(*) FILTER (shetach = 0) AS zero_area_businesses,
    sum(annual_compensation_ils) AS total_ils,
    avg(compensation_utilization_pct) AS mean_utilization_pct,
    100 * total_ils / sum(theoretical_max_compensation_ils) AS weighted_utilization_pct
FROM gold_business_annual
GROUP BY ROLLUP (business_usage)
HAVING count(*) > 0
