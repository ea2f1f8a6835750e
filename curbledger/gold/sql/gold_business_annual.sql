WITH totals AS (
    SELECT business_id, arg_min(street_signature, compensation_date) AS first_signature,
        count(*) AS closed_days, sum(daily_compensation_ils) AS total
    FROM gold_daily_compensation
    GROUP BY ALL
)
SELECT business_id, street_name_raw AS business_street_name_raw,
    first_signature AS street_signature, house_number, business_usage, shetach, x_coord, y_coord,
    geometry_json, closed_days AS eligible_closed_days_2023, total AS annual_compensation_ils,
    2023 AS compensation_year, closed_days * 1e4 AS theoretical_max_compensation_ils,
    IF(shetach = 0, 0, total / shetach) AS cost_per_area,
    100 * total / theoretical_max_compensation_ils AS compensation_utilization_pct
FROM totals JOIN silver_businesses USING (business_id)
