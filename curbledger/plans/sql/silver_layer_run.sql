SELECT 'silver_street_closures_daily' AS table_name, count(*) AS row_count,
    count(DISTINCT closure_id) AS distinct_ids
FROM silver_closures_daily
UNION ALL
SELECT 'silver_street_segments', count(*), count(DISTINCT segment_id) FROM silver_street_segments
UNION ALL
SELECT 'silver_businesses', count(*), count(DISTINCT business_id) FROM silver_businesses
