SELECT segment_match_method, count(*) AS businesses,
    count(*) / (SELECT count(*) FROM silver_businesses) AS share,
    count(DISTINCT assigned_segment_id) AS segments,
    count(*) FILTER (assigned_segment_street_signature != street_signature) AS name_mismatches,
    count(segment_distance_m) AS with_distance,
    count(*) FILTER (segment_distance_m > 400) AS beyond_400,
    avg(segment_distance_m) AS mean_distance_m, median(segment_distance_m) AS median_distance_m,
    max(segment_distance_m) AS max_distance_m
FROM silver_businesses
GROUP BY segment_match_method
