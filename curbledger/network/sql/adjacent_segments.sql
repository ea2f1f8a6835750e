WITH ends AS (SELECT segment_id, unnest(junctions) AS junction FROM segment_junctions)
SELECT DISTINCT a.segment_id, b.segment_id AS neighbour_id
FROM ends AS a JOIN ends AS b USING (junction)
