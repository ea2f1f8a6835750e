SELECT *, NOT is_municipal AND street_signature != '0' AS is_payable,
    coalesce(business_display_name, holder_name, 'Business #' || business_id) AS business_name,
    least(10000, shetach * 100) AS payout_ils
FROM (
    SELECT *,
        EXISTS (SELECT 1 FROM municipal_markers WHERE contains(holder_name, marker)) AS is_municipal
    FROM silver_business_records
)
