WITH best AS (
    SELECT *
    FROM business_segment_candidates
    WHERE tier < 4
    QUALIFY row_number() OVER (
        PARTITION BY business_id
        ORDER BY tier, round(distance_m, 3), segment_id, segment_feature_index) = 1
)
SELECT business_id, business_k_rechov, business_usage, b.street_name_raw, b.street_signature,
    house_number, holder_name, business_display_name, x_coord, y_coord, geometry_json, shetach,
    s.segment_id AS assigned_segment_id, k_rechov AS assigned_segment_k_rechov,
    s.street_signature AS assigned_segment_street_signature, distance_m AS segment_distance_m,
    CASE
        WHEN tier IN (0, 1) THEN 'HOUSE_RANGE'
        WHEN tier = 2 THEN 'NEAREST_POLYLINE'
        WHEN tier = 3 THEN 'NEAREST_FALLBACK_CAPPED_1000M'
        ELSE 'NO_SEGMENT_MATCH'
    END AS segment_match_method,
    tier IS NOT NULL AS spatial_match_available
FROM silver_business_records AS b
LEFT JOIN best USING (business_id)
LEFT JOIN silver_street_segments AS s ON s.feature_index = segment_feature_index
