WITH scenarios AS (
    SELECT *
    FROM unnest([100, 400]) AS n (near_m), unnest([500, 1000, 2000]) AS f (fallback_m),
        unnest([100, 300]) AS l (long_m)
), best AS (
    SELECT near_m, fallback_m, long_m, business_id, c.segment_id, CASE
        WHEN house_range_match AND shape_length_m >= long_m THEN 0
        WHEN house_range_match THEN 1
        WHEN distance_m <= near_m THEN 2
        WHEN distance_m <= fallback_m THEN 3
    END AS new_tier
    FROM business_segment_candidates AS c
    JOIN silver_street_segments ON feature_index = segment_feature_index
    JOIN scenarios ON house_range_match OR distance_m <= fallback_m
    QUALIFY row_number() OVER (
        PARTITION BY near_m, fallback_m, long_m, business_id
        ORDER BY new_tier, round(distance_m, 3), c.segment_id) = 1
), blocked AS (
    SELECT segment_id, count(DISTINCT affected_date) AS dates
    FROM gold_impacted_segments
    GROUP BY ALL
)
SELECT near_m, fallback_m, long_m, count(*) FILTER (new_tier <= 1) AS by_house_range,
    count(*) FILTER (new_tier = 2) AS by_nearest, count(*) FILTER (new_tier = 3) AS by_fallback,
    count(business_id) FILTER (new_tier IS NULL) AS unmatched,
    count(*) FILTER (segment_id IS DISTINCT FROM assigned_segment_id) AS changed,
    coalesce(sum(dates * least(10000, 100 * shetach)), 0) AS total_ils
FROM scenarios
LEFT JOIN silver_businesses ON true
LEFT JOIN best USING (near_m, fallback_m, long_m, business_id)
LEFT JOIN blocked USING (segment_id)
GROUP BY ALL
