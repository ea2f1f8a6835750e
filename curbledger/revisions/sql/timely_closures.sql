SELECT * FROM street_closures WHERE bronze_ingested_at_utc < '2024-01-01'
