WITH costs AS (
    SELECT round(cost_per_area, 2) AS cost, annual_compensation_ils FROM gold_business_annual
), bins AS (
    SELECT unnest(generate_series(0, floor(max(cost))::BIGINT, 500))::INT AS bin_from,
        count(*) AS everyone
    FROM costs
)
SELECT bin_from, bin_from + 500 AS bin_to, count(cost) AS businesses,
    count(cost) / everyone AS share, coalesce(sum(annual_compensation_ils), 0) AS total_ils
FROM bins LEFT JOIN costs ON cost >= bin_from AND cost < bin_from + 500
GROUP BY bin_from, everyone
