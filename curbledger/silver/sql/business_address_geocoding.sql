WITH best AS (
    SELECT * FROM business_segment_candidates
    QUALIFY tier <= 1 AND row_number() OVER (
        PARTITION BY business_id
        ORDER BY tier, round(distance_m, 3), segment_id, segment_feature_index) = 1
), ranges AS (
    SELECT feature_index AS segment_feature_index, unnest(['left', 'right']) AS side,
        unnest([left_from, right_from])::BIGINT AS low, unnest([left_to, right_to]) AS high
    FROM silver_street_segments
), sided AS (
    SELECT business_id, segment_feature_index, side,
        IF(low = high, 0.5, (house_number_int - low) / (high - low)) AS fraction
    FROM best JOIN silver_business_records USING (business_id)
    JOIN ranges USING (segment_feature_index)
    WHERE house_number_int BETWEEN low AND high
    QUALIFY row_number() OVER (
        PARTITION BY business_id ORDER BY (house_number_int - low) % 2, side) = 1
), steps AS (
    SELECT *, lead(x) OVER path - x AS dx, lead(y) OVER path - y AS dy, sqrt(dx^2 + dy^2) AS step
    FROM segment_path_points
    WINDOW path AS (PARTITION BY feature_index, path_no ORDER BY point_no)
), walked AS (
    SELECT *, sum(step) OVER (PARTITION BY feature_index ORDER BY path_no, point_no) AS reached,
        sum(step) OVER (PARTITION BY feature_index) AS whole
    FROM steps WHERE step IS NOT NULL
), addresses AS (
    SELECT business_id, side, IF(step = 0, 0, 1 - (reached - fraction * whole) / step) AS share,
        x + share * dx AS address_x, y + share * dy AS address_y
    FROM sided JOIN walked ON feature_index = segment_feature_index
    WHERE whole > 0 AND reached >= fraction * whole - 1e-9
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY path_no, point_no) = 1
)
SELECT business_id, side, address_x, address_y,
    sqrt((address_x - x_coord)^2 + (address_y - y_coord)^2) AS offset_m,
    CASE
        WHEN side IS NULL THEN 'unplaced'
        WHEN offset_m IS NULL THEN 'filled'
        WHEN offset_m > 400 THEN 'misplaced'
        ELSE 'confirmed'
    END AS verdict
FROM silver_business_records LEFT JOIN addresses USING (business_id)
