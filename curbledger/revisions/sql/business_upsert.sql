SELECT business_id, feature_index, date_import_ts, street_signature, holder_name, shetach, CASE
    WHEN bronze_ingested_at_utc < '2023-07-01' THEN 'unchanged'
    WHEN min(bronze_ingested_at_utc) OVER (PARTITION BY business_id) < '2023-07-01' THEN 'updated'
    ELSE 'inserted'
END AS action
FROM eligible_versions
QUALIFY preference = 1
