WITH RECURSIVE reached (segment_id, origin) AS (
    SELECT segment_id, segment_id FROM silver_street_segments
    UNION
    SELECT neighbour_id, origin
    FROM reached JOIN adjacent_segments USING (segment_id)
    WHERE origin < neighbour_id
)
SELECT segment_id, min(origin) AS component_id,
    count(*) OVER (PARTITION BY min(origin)) AS component_segments
FROM reached
GROUP BY segment_id
