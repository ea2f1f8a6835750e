SELECT attributes.*, geometry_json, bronze_ingested_at_utc,
    row_number() OVER (
        PARTITION BY business_id
        ORDER BY date_import_ts DESC NULLS LAST, object_id DESC NULLS LAST, feature_index DESC
    ) AS preference
FROM business_attributes AS attributes
JOIN (SELECT feature_index, geometry_json, bronze_ingested_at_utc FROM business_features)
    USING (feature_index)
WHERE business_id IS NOT NULL AND street_signature != ''
    AND NOT EXISTS (SELECT 1 FROM ineligible_usages WHERE usage_type = business_usage)
