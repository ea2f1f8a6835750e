SELECT business_id, feature_index, date_import_ts, street_signature, business_usage, shetach,
    count(*) OVER (PARTITION BY business_id) AS versions
FROM eligible_versions
QUALIFY preference = 1
