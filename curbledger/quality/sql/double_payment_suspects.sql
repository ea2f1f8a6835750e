WITH paid AS (
    SELECT business_id, payout_ils, sum(payout_ils) AS amount
    FROM gold_payout_assignment
    GROUP BY ALL
)
SELECT holder_identifier, street_signature, count(*) AS businesses,
    count(DISTINCT house_number_int) AS addresses, sum(amount) AS total_ils,
    greatest(sum(payout_ils) - 10000, 0) AS daily_ils_above_cap
FROM paid JOIN silver_business_records USING (business_id)
WHERE holder_identifier IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
