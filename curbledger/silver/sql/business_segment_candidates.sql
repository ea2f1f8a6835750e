WITH same_street AS (
    SELECT business_id, s.feature_index AS segment_feature_index
    FROM silver_business_records AS b
    JOIN silver_street_segments AS s ON business_k_rechov::VARCHAR = k_rechov
    UNION
    SELECT business_id, s.feature_index
    FROM silver_business_records AS b JOIN silver_street_segments AS s USING (street_signature)
    WHERE street_signature != '0'
), projected AS (
    SELECT *, IF(dx = 0 AND dy = 0, 0, greatest(0, least(1,
        ((x_coord - x) * dx + (y_coord - y) * dy) / (dx * dx + dy * dy)))) AS t
    FROM same_street
    JOIN silver_business_records USING (business_id)
    JOIN segment_edges USING (segment_feature_index)
), measured AS (
    SELECT business_id, segment_feature_index, house_number_int,
        min(sqrt((x_coord - x - t * dx) ^ 2 + (y_coord - y - t * dy) ^ 2)) AS distance_m
    FROM projected
    GROUP BY ALL
)
SELECT business_id, segment_feature_index, segment_id, distance_m,
    coalesce(house_number_int BETWEEN left_from AND left_to
        OR house_number_int BETWEEN right_from AND right_to, false) AS house_range_match,
    CASE
        WHEN house_range_match AND shape_length_m >= 300 THEN 0
        WHEN house_range_match THEN 1
        WHEN distance_m <= 400 THEN 2
        WHEN distance_m <= 1000 THEN 3
        ELSE 4
    END AS tier
FROM measured JOIN silver_street_segments ON feature_index = segment_feature_index
