WITH days AS (
    SELECT *, IF(street_role = 'from', start_cross_street_id, end_cross_street_id) AS cross_id
    FROM settled_days
), addresses AS (
    SELECT DISTINCT business_k_rechov AS k, street_signature AS name FROM silver_business_records
)
SELECT * FROM days JOIN addresses ON k = main_street_id
UNION ALL
SELECT * FROM days JOIN addresses ON k = cross_id
UNION ALL
SELECT * FROM days JOIN addresses ON name = street_signature
WHERE k IS NULL OR main_street_id IS NULL OR cross_id IS NULL
