SELECT feature_index,
    (dense_rank() OVER (PARTITION BY feature_index ORDER BY path_place) - 1)::INT AS path_no,
    (row_number() OVER (PARTITION BY feature_index, path_place ORDER BY point_place) - 1)::INT
        AS point_no,
    x, y
FROM written_points
WHERE is_good
