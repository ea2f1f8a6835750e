WITH RECURSIVE reached (segment_id, affected_date, steps) AS (
    SELECT segment_id, affected_date, 0 FROM gold_impacted_segments
    UNION
    SELECT neighbour_id, affected_date, steps + 1
    FROM reached JOIN adjacent_segments USING (segment_id)
    WHERE steps < 3
), nearest AS (
    SELECT segment_id, affected_date, min(steps) AS hops FROM reached GROUP BY ALL
)
SELECT segment_id, hops, count(*) AS days, min(affected_date) AS first_date,
    (SELECT count(*) FROM silver_businesses WHERE assigned_segment_id = segment_id) AS businesses
FROM nearest
GROUP BY segment_id, hops
