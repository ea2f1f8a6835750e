SELECT 'bronze_street_closures' AS table_name, count(*) AS row_count,
    count(DISTINCT id) AS distinct_ids
FROM ingest_closures_csv
UNION ALL
SELECT 'bronze_businesses_features', count(*), count(DISTINCT business_id)
FROM ingest_business_features
UNION ALL
SELECT 'bronze_street_segments', count(*), count(DISTINCT unique_id) FROM ingest_street_segments
