WITH holders AS (
    SELECT business_id, holder_name, holder_identifier,
        EXISTS (
            SELECT 1 FROM municipal_markers, range(-1, 2) AS lengths(longer),
                unnest(range(length(holder_name) + 1)) AS places(place),
                (SELECT substring(holder_name, place + 1, length(marker) + longer) AS part)
            WHERE list_bool_or([
                part[:n] = marker[:n]
                    AND part[n + 1 + (longer >= 0)::INT:] = marker[n + 1 + (longer <= 0)::INT:]
                FOR n IN range(length(marker) + 1)
            ])
        ) AS near_marker,
        EXISTS (SELECT 1 FROM municipal_markers WHERE contains(holder_name, marker)) AS is_city
    FROM silver_business_records
), judged AS (
    SELECT * EXCLUDE (is_city), holder_identifier IS NOT NULL
        AND avg(is_city::INT) OVER (PARTITION BY holder_identifier) > 0.5 AS city_identifier
    FROM holders
)
SELECT judged.*,
    sum(IF(model = 'assignment', payout_ils, 0)) AS assignment_ils,
    sum(IF(model = 'precision', payout_ils, 0)) AS precision_ils
FROM judged JOIN all_payouts USING (business_id)
WHERE near_marker OR city_identifier
GROUP BY ALL
