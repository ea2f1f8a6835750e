SELECT *, NULL::TIMESTAMP AS bronze_ingested_at_utc FROM ingest_business_features
