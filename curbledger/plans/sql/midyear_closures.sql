SELECT * FROM street_closures WHERE bronze_ingested_at_utc < '2023-07-01'
