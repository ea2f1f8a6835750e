WITH listed AS (
    SELECT *, CASE
        WHEN trim(street_name_raw, ' ') = '0' THEN 'INVALID_SOURCE_DATA'
        WHEN street_signature IN (
            SELECT street_signature FROM flagged_businesses WHERE NOT is_municipal) THEN NULL
        WHEN street_signature = '0' OR street_signature NOT IN (
            SELECT street_signature FROM flagged_businesses) THEN 'STREET_NOT_FOUND_IN_BUSINESS_DB'
        ELSE 'MATCHED_STREET_BUT_NO_ELIGIBLE_BUSINESSES'
    END AS audit_reason
    FROM settled_days
    UNION ALL
    SELECT *, 'MATCHED_STREET_BUT_NO_ELIGIBLE_BUSINESSES'
    FROM settled_days ANTI JOIN gold_payout_assignment USING (closure_id)
)
SELECT closure_id, affected_date AS date, street_signature, street_name_raw AS street_name,
    t_sug AS closure_category, audit_reason
FROM listed
WHERE audit_reason IS NOT NULL
