WITH streets AS (
    SELECT street_signature, count(DISTINCT business_id) AS street_businesses,
        count(DISTINCT compensation_date) AS street_days,
        sum(daily_compensation_ils) AS street_annual_compensation_ils
    FROM gold_daily_compensation
    GROUP BY ALL
)
SELECT business_id, street_signature, annual_compensation_ils, street_businesses, street_days,
    street_annual_compensation_ils,
    rank() OVER (PARTITION BY street_signature ORDER BY round(annual_compensation_ils, 2) DESC)
        AS rank_on_street
FROM gold_business_annual JOIN streets USING (street_signature)
