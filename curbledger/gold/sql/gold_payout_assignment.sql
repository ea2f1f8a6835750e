WITH longest AS (
    SELECT k, name, affected_date, closure_id, t_sug
    FROM street_matches
    QUALIFY row_number() OVER (
        PARTITION BY k, name, affected_date
        ORDER BY epoch(closure_end_ts) - epoch(closure_start_ts) DESC NULLS LAST,
            closure_id DESC, street_role, t_sug) = 1
)
SELECT affected_date AS date, business_id, business_name, street_name_raw AS street_name,
    street_name_raw, payout_ils, payout_ils = 10000 AS is_capped, t_sug AS closure_category,
    closure_id, business_usage, shetach, holder_name, x_coord, y_coord
FROM flagged_businesses
JOIN longest ON k IS NOT DISTINCT FROM business_k_rechov AND name = street_signature
WHERE is_payable
