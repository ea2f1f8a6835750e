SELECT business_id, assigned_segment_id, segment_id AS nearest_segment_id, distance_m, CASE
    WHEN segment_id IS NULL THEN 'none'
    WHEN assigned_segment_id IS NULL THEN 'rescued'
    WHEN assigned_segment_id = segment_id THEN 'same'
    ELSE 'other'
END AS verdict
FROM silver_businesses LEFT JOIN nearby_segments USING (business_id)
QUALIFY row_number() OVER (
    PARTITION BY business_id ORDER BY round(distance_m, 3), segment_id, segment_feature_index) = 1
