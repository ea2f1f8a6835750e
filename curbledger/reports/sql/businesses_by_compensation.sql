SELECT business_id, row_number() OVER ranking AS position, business_street_name_raw,
    eligible_closed_days_2023, annual_compensation_ils,
    sum(annual_compensation_ils) OVER ranking / nullif(sum(annual_compensation_ils) OVER (), 0)
        AS cumulative_share
FROM gold_business_annual
WINDOW ranking AS (ORDER BY round(annual_compensation_ils, 2) DESC, business_id)
ORDER BY position
