SELECT (row_number() OVER (
        ORDER BY round(annual_compensation_ils, 2) DESC, street_signature, street_name_raw
    ))::INT AS position,
    street_signature, street_name_raw, unique_businesses, closed_days_with_compensation_2023,
    annual_compensation_ils
FROM gold_street_annual
ORDER BY position
LIMIT 20
