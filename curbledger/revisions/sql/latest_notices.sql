SELECT *
FROM typed_notices
QUALIFY bronze_ingested_at_utc = max(bronze_ingested_at_utc) OVER (PARTITION BY closure_id)
