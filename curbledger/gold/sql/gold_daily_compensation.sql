WITH longest AS (
    SELECT *
    FROM gold_impacted_segments
    QUALIFY row_number() OVER (
        PARTITION BY segment_id, affected_date
        ORDER BY epoch(closure_end_ts) - epoch(closure_start_ts) DESC NULLS LAST, closure_id DESC
    ) = 1
)
SELECT business_id, affected_date AS compensation_date, closure_id,
    main_street_signature AS street_signature, main_street_name_raw AS closure_street_name_raw,
    street_name_raw AS business_street_name_raw, business_usage, shetach, assigned_segment_id,
    least(10000, shetach * 100) AS daily_compensation_ils
FROM silver_businesses JOIN longest ON segment_id = assigned_segment_id
