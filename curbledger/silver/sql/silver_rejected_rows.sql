WITH judged AS (
    SELECT 'street_closures' AS source_table, id AS source_key, CASE
        WHEN closure_id IS NULL THEN 'BAD_ID'
        WHEN first_day IS NULL THEN 'NO_DATE'
        WHEN concat(a.street_signature, b.street_signature) = '' THEN 'NO_STREET_NAME'
    END AS reason
    FROM typed_notices
    LEFT JOIN street_name_signatures AS a ON a.street_name_raw = me_shem_rechov
    LEFT JOIN street_name_signatures AS b ON b.street_name_raw = ad_shem_rechov
    UNION ALL
    SELECT 'street_segments', feature_index::VARCHAR, 'NO_STREET_NAME'
    FROM street_segments ANTI JOIN silver_street_segments USING (feature_index)
    UNION ALL
    SELECT 'business_features', feature_index::VARCHAR, CASE
        WHEN business_id IS NULL THEN 'BAD_ID'
        WHEN street_signature = '' THEN 'NO_STREET_NAME'
        WHEN business_usage IN (SELECT usage_type FROM ineligible_usages) THEN 'INELIGIBLE_USAGE'
        ELSE 'SUPERSEDED'
    END
    FROM business_attributes ANTI JOIN silver_business_records USING (feature_index)
)
SELECT * FROM judged WHERE reason IS NOT NULL
