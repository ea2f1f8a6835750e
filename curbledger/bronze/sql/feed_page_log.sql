WITH counted AS (
    SELECT feed, fetch_id, page_number, result_offset, status,
        IF(failure IS NULL, coalesce(json_array_length(page, '$.features'), 0), NULL)::INT
            AS feature_count,
        IF(failure IS NULL,
            (page -> '$.exceededTransferLimit')::VARCHAR IS NOT DISTINCT FROM 'true', NULL)
            AS exceeded_transfer_limit
    FROM judged_fetches
)
SELECT *, IF(status = 'used', result_offset - lag(result_offset::BIGINT + feature_count, 1, 0)
    OVER (PARTITION BY feed, status ORDER BY page_number), NULL) AS offset_gap
FROM counted
