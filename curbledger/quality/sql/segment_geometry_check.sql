SELECT count(*) AS row_count,
    count(*) FILTER (trim(geometry_json, ' ') NOT IN ('{}', '[]')) AS with_geometry,
    (SELECT count(DISTINCT feature_index) FROM segment_path_points) AS with_points,
    (SELECT count(DISTINCT feature_index) FROM segment_path_points WHERE point_no > 0)
        AS with_edges,
    with_geometry = 0 AS geometry_warning
FROM street_segments
