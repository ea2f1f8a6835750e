WITH elements AS (
    SELECT feed, fetch_id, page_number, result_offset, source_url,
        unnest(features) AS feature, generate_subscripts(features, 1) - 1 AS page_position
    FROM (SELECT *, page -> '$.features[*]' AS features FROM judged_fetches WHERE status = 'used')
)
SELECT *,
    row_number() OVER (PARTITION BY feed ORDER BY page_number, page_position) - 1 AS feature_index
FROM elements
