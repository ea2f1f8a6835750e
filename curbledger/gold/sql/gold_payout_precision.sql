WITH longest AS (
    SELECT segment_id, affected_date, closure_id, t_sug
    FROM gold_impacted_segments JOIN lead_rows AS l USING (closure_id, affected_date)
    QUALIFY row_number() OVER (
        PARTITION BY segment_id, affected_date
        ORDER BY epoch(l.closure_end_ts) - epoch(l.closure_start_ts) DESC NULLS LAST,
            closure_id DESC) = 1
)
SELECT affected_date AS date, business_id, business_name, street_name_raw AS street_name,
    street_name_raw, payout_ils, payout_ils = 10000 AS is_capped, t_sug AS closure_category,
    closure_id, business_usage, shetach, holder_name, x_coord, y_coord
FROM flagged_businesses
JOIN (SELECT business_id, assigned_segment_id FROM silver_businesses) USING (business_id)
JOIN longest ON segment_id = assigned_segment_id
WHERE is_payable
