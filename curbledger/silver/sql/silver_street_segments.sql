WITH typed AS (
    SELECT *, coalesce(t_shem_rechov, t_rechov) AS street_name_raw,
        list_transform([left_from, left_to, right_from, right_to], lambda t:
            IF(regexp_full_match(t, '\s*[+-]?\d+\s*'), try_cast(t AS INT), NULL)) AS houses,
        try_cast(shape_length AS DOUBLE) AS metres
    FROM street_segments
), counts AS (
    SELECT feature_index, count(*) AS points FROM segment_path_points GROUP BY ALL
), midpoints AS (
    SELECT feature_index, sum(x) / 2 AS segment_mid_x, sum(y) / 2 AS segment_mid_y
    FROM written_points
    WHERE path_place = 1 AND point_place IN (1, entries) AND is_good
    GROUP BY ALL
    HAVING count(*) = 2
)
SELECT feature_index,
    coalesce(unique_id, k_rechov || '_' || feature_index, feature_index::VARCHAR) AS segment_id,
    k_rechov, street_name_raw, street_signature,
    houses[1] AS left_from, houses[2] AS left_to, houses[3] AS right_from, houses[4] AS right_to,
    ms_merechov, ms_lerechov, IF(isfinite(metres), metres, NULL) AS shape_length_m,
    coalesce(points, 0)::INT AS point_count, segment_mid_x, segment_mid_y
FROM typed
JOIN street_name_signatures USING (street_name_raw)
LEFT JOIN counts USING (feature_index)
LEFT JOIN midpoints USING (feature_index)
WHERE street_signature != ''
