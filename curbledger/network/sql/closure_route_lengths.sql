WITH RECURSIVE arcs AS (
    SELECT street_id, shape_length_m,
        unnest(junctions) AS node, unnest(list_reverse(junctions)) AS next_node
    FROM segment_junctions
    WHERE len(junctions) = 2 AND shape_length_m > 0
), stretches AS (
    SELECT DISTINCT main_street_id AS main, start_cross_street_id AS a, end_cross_street_id AS b,
        least(main, a) || ' ' || greatest(main, a) AS origin,
        least(main, b) || ' ' || greatest(main, b) AS node
    FROM closure_notices
    WHERE main != 0 AND a != 0 AND b != 0 AND a != b
), routes (main, origin, is_closed, node, metres) USING KEY (main, origin, is_closed, node) AS (
    SELECT DISTINCT main, origin, unnest([true, false]), origin, 0::DOUBLE FROM stretches
    UNION ALL
    SELECT step.*
    FROM (
        SELECT main, origin, is_closed, next_node AS node, min(metres + shape_length_m) AS metres
        FROM routes JOIN arcs USING (node)
        WHERE (street_id = main) = is_closed AND (is_closed OR metres + shape_length_m <= 3000)
        GROUP BY main, origin, is_closed, next_node
    ) AS step
    LEFT JOIN recurring.routes AS known USING (main, origin, is_closed, node)
    WHERE known.metres IS NULL OR step.metres < known.metres
)
SELECT main AS main_street_id, a AS start_cross_street_id, b AS end_cross_street_id,
    min(metres) FILTER (is_closed) AS closed_length_m,
    min(metres) FILTER (NOT is_closed) AS detour_length_m
FROM stretches LEFT JOIN routes USING (main, origin, node)
GROUP BY ALL
