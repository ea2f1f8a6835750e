WITH blocks AS (
    SELECT closure_id, segment_id AS assigned_segment_id, affected_date AS compensation_date,
        count(*) OVER (PARTITION BY segment_id, affected_date) AS closures
    FROM gold_impacted_segments
)
SELECT blocks.closure_id, count(business_id) AS business_days,
    count(DISTINCT business_id) AS businesses,
    coalesce(sum(daily_compensation_ils), 0) AS gross_ils,
    coalesce(sum(daily_compensation_ils / closures), 0) AS shared_ils,
    coalesce(sum(daily_compensation_ils) FILTER (closures = 1), 0) AS sole_ils
FROM blocks LEFT JOIN gold_daily_compensation USING (assigned_segment_id, compensation_date)
GROUP BY ALL
