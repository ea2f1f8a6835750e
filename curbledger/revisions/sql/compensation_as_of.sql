WITH days AS (
    SELECT business_id, daily_compensation_ils, c.shetach, coalesce(
        arg_max(h.shetach, valid_from) FILTER (valid_from::DATE <= compensation_date),
        arg_min(h.shetach, valid_from), c.shetach) AS area
    FROM gold_daily_compensation AS c LEFT JOIN business_history AS h USING (business_id)
    GROUP BY business_id, compensation_date, daily_compensation_ils, c.shetach
)
SELECT business_id, count(*) AS closed_days, sum(daily_compensation_ils) AS latest_ils,
    sum(least(10000, 100 * area)) AS as_of_ils, count(*) FILTER (area != shetach) AS repriced_days
FROM days
GROUP BY ALL
