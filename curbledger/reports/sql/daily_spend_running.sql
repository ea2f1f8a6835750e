WITH calendar AS (
    SELECT model, DATE '2023-01-01' + unnest(range(365))::INT AS date FROM payout_models
), days AS (
    SELECT model, date, count(business_id) AS businesses, coalesce(sum(payout_ils), 0) AS day_ils
    FROM calendar LEFT JOIN all_payouts USING (model, date)
    GROUP BY ALL
)
SELECT *, sum(day_ils) OVER (PARTITION BY model ORDER BY date ROWS 6 PRECEDING) AS trailing_7_ils,
    sum(day_ils) OVER (PARTITION BY model ORDER BY date) AS year_to_date_ils
FROM days
