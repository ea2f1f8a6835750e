SELECT street_signature, business_street_name_raw AS street_name_raw,
    count(DISTINCT business_id) AS unique_businesses,
    count(DISTINCT compensation_date) AS closed_days_with_compensation_2023,
    sum(daily_compensation_ils) AS annual_compensation_ils, 2023 AS compensation_year
FROM gold_daily_compensation
GROUP BY ALL
