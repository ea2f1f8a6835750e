SELECT b.compensation_year, business_id, business_street_name_raw, street_signature, house_number,
    business_usage, shetach, eligible_closed_days_2023, b.annual_compensation_ils,
    theoretical_max_compensation_ils, cost_per_area, compensation_utilization_pct,
    x_coord, y_coord, geometry_json, closed_days_with_compensation_2023,
    s.annual_compensation_ils AS street_annual_compensation_ils
FROM gold_business_annual AS b JOIN gold_street_annual AS s USING (street_signature)
