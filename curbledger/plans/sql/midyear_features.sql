SELECT * FROM business_features WHERE bronze_ingested_at_utc < '2023-07-01'
