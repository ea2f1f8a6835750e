WITH days AS (
    SELECT *, IF(street_role = 'from', main_street_id, NULL) AS closed_street_id FROM settled_days
), candidates AS (
    SELECT days.*, segment_id, feature_index, ms_merechov, ms_lerechov, segment_mid_x, segment_mid_y
    FROM days LEFT JOIN silver_street_segments ON closed_street_id::VARCHAR = k_rechov
    WHERE closed_street_id IS NOT NULL
    UNION ALL
    SELECT days.*, segment_id, feature_index, ms_merechov, ms_lerechov, segment_mid_x, segment_mid_y
    FROM days LEFT JOIN silver_street_segments USING (street_signature)
    WHERE closed_street_id IS NULL
), spreads AS (
    SELECT *,
        max(segment_mid_x) OVER street - min(segment_mid_x) OVER street AS width,
        max(segment_mid_y) OVER street - min(segment_mid_y) OVER street AS height
    FROM candidates
    WINDOW street AS (PARTITION BY closure_id, affected_date, street_signature)
), placed AS (
    SELECT *, CASE WHEN width >= height THEN 'x' WHEN width < height THEN 'y' END AS axis,
        IF(axis = 'x', segment_mid_x, segment_mid_y) AS place
    FROM spreads
)
SELECT *,
    min(place) FILTER (start_cross_street_id::VARCHAR IN (ms_merechov, ms_lerechov)) OVER street
        AS start_anchor,
    min(place) FILTER (end_cross_street_id::VARCHAR IN (ms_merechov, ms_lerechov)) OVER street
        AS end_anchor
FROM placed
WINDOW street AS (PARTITION BY closure_id, affected_date, street_signature)
