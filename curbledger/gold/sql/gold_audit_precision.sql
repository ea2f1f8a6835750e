WITH assigned AS (
    SELECT assigned_segment_id AS segment_id, is_municipal
    FROM silver_businesses JOIN flagged_businesses USING (business_id)
    WHERE assigned_segment_id IS NOT NULL
)
SELECT closure_id, affected_date AS date, segment_id, main_street_name_raw AS street_name,
    main_street_signature AS street_signature, t_sug AS closure_category, CASE
        WHEN trim(main_street_name_raw, ' ') = '0' THEN 'INVALID_SOURCE_DATA'
        WHEN main_street_signature = '0' OR main_street_signature NOT IN (
            SELECT street_signature FROM silver_businesses) THEN 'STREET_NOT_FOUND_IN_BUSINESS_DB'
        WHEN segment_id NOT IN (SELECT segment_id FROM assigned) THEN 'OUTSIDE_SPATIAL_IMPACT_ZONE'
        ELSE 'MATCHED_STREET_BUT_NO_ELIGIBLE_BUSINESSES'
    END AS audit_reason
FROM gold_impacted_segments JOIN lead_rows USING (closure_id, affected_date)
WHERE segment_id NOT IN (SELECT segment_id FROM assigned WHERE NOT is_municipal)
UNION ALL
SELECT closure_id, affected_date, NULL, street_name_raw, street_signature, t_sug,
    'Unmapped Street (No GIS Match)'
FROM lead_rows ANTI JOIN gold_impacted_segments USING (closure_id, affected_date)
UNION ALL
SELECT closure_id, affected_date, NULL, street_name_raw, street_signature, t_sug,
    'MATCHED_STREET_BUT_NO_ELIGIBLE_BUSINESSES'
FROM lead_rows ANTI JOIN gold_payout_precision USING (closure_id)
