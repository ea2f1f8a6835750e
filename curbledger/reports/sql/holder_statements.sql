SELECT holder_identifier, count(DISTINCT business_id) AS businesses, count(*) AS business_days,
    sum(IF(is_payable, daily_compensation_ils, 0)) AS payable_ils,
    sum(IF(is_municipal, daily_compensation_ils, 0)) AS municipal_ils,
    sum(IF(is_payable OR is_municipal, 0, daily_compensation_ils)) AS no_street_ils
FROM gold_daily_compensation JOIN flagged_businesses USING (business_id)
GROUP BY ALL
