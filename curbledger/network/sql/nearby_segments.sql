WITH projected AS (
    SELECT *, IF(dx = 0 AND dy = 0, 0, greatest(0, least(1,
        ((x_coord - x) * dx + (y_coord - y) * dy) / (dx * dx + dy * dy)))) AS t
    FROM silver_business_records JOIN segment_edges
        ON x_coord BETWEEN x - abs(dx) - 1001 AND x + abs(dx) + 1001
        AND y_coord BETWEEN y - abs(dy) - 1001 AND y + abs(dy) + 1001
)
SELECT business_id, segment_id, segment_feature_index,
    min(sqrt((x_coord - x - t * dx) ^ 2 + (y_coord - y - t * dy) ^ 2)) AS distance_m
FROM projected
GROUP BY ALL
HAVING distance_m <= 1000
