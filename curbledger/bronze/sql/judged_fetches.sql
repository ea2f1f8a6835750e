WITH fetches AS (
    SELECT 'businesses' AS feed, *, try_cast(payload_json AS JSON) AS page FROM business_pages
    UNION ALL
    SELECT 'segments', *, try_cast(payload_json AS JSON) FROM segment_pages
), judged AS (
    SELECT *, CASE
        WHEN json_type(page) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN (page ->> '$.error') IS NOT NULL THEN 'error'
    END AS failure
    FROM fetches
)
SELECT *, coalesce(failure, IF(
    fetch_id = max(fetch_id) OVER (PARTITION BY feed, page_number, failure),
    'used', 'superseded')) AS status
FROM judged
