WITH versions AS (
    SELECT *, to_json([shetach::VARCHAR, business_usage, holder_name, street_signature]) AS state
    FROM eligible_versions
    WHERE date_import_ts IS NOT NULL
    QUALIFY preference = min(preference) OVER (PARTITION BY business_id, date_import_ts)
), openings AS (
    SELECT *
    FROM versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY business_id ORDER BY date_import_ts)
)
SELECT business_id, date_import_ts AS valid_from,
    lead(date_import_ts) OVER (PARTITION BY business_id ORDER BY date_import_ts) AS valid_to,
    valid_to IS NULL AS is_current, shetach, business_usage, holder_name, street_signature
FROM openings
