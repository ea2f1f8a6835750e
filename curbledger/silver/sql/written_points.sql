WITH documents AS (
    SELECT feature_index, try_cast(paths_json AS JSON) AS d FROM street_segments
), arrays AS (
    SELECT feature_index, CASE
        WHEN json_type(d) = 'ARRAY' THEN json_extract(d, '$[*]')
        WHEN coalesce(d ->> '$.paths', '') IN ('', '[]', '{}') THEN json_extract(d, '$.path[*]')
        ELSE json_extract(d, '$.paths[*]')
    END AS paths
    FROM documents
), paths AS (
    SELECT feature_index, generate_subscripts(paths, 1) AS path_place,
        json_extract(unnest(paths), '$[*]') AS points
    FROM arrays
), points AS (
    SELECT feature_index, path_place, len(points) AS entries,
        generate_subscripts(points, 1) AS point_place, unnest(points) AS point
    FROM paths
)
SELECT *, try_cast(point ->> '$[0]' AS DOUBLE) AS x, try_cast(point ->> '$[1]' AS DOUBLE) AS y,
    coalesce(isfinite(x) AND isfinite(y), false) AS is_good
FROM points
