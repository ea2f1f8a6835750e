WITH sides AS (
    SELECT k_rechov, segment_id, 'left' AS side, left_from AS low, left_to AS high
    FROM silver_street_segments
    UNION ALL
    SELECT k_rechov, segment_id, 'right', right_from, right_to FROM silver_street_segments
), ranges AS (
    SELECT * FROM sides WHERE low BETWEEN 1 AND high
)
SELECT k_rechov, side, a.segment_id AS segment_a, b.segment_id AS segment_b,
    min(greatest(a.low, b.low)) AS first_shared, max(least(a.high, b.high)) AS last_shared
FROM ranges AS a JOIN ranges AS b USING (k_rechov, side)
WHERE a.segment_id < b.segment_id AND a.low <= b.high AND b.low <= a.high
GROUP BY ALL
