WITH edges AS (
    SELECT feature_index, x, y, lead(x) OVER path - x AS dx, lead(y) OVER path - y AS dy
    FROM segment_path_points
    WINDOW path AS (PARTITION BY feature_index, path_no ORDER BY point_no)
    QUALIFY dx IS NOT NULL
)
SELECT feature_index AS segment_feature_index, segment_id,
    coalesce(x, segment_mid_x) AS x, coalesce(y, segment_mid_y) AS y,
    coalesce(dx, 0) AS dx, coalesce(dy, 0) AS dy
FROM silver_street_segments LEFT JOIN edges USING (feature_index)
