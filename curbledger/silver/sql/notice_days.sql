WITH roles AS (
    SELECT *, 'from' AS street_role, me_shem_rechov AS street_name_raw FROM typed_notices
    UNION ALL
    SELECT *, 'to', ad_shem_rechov FROM typed_notices
)
SELECT roles.*, street_signature,
    unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS affected_date
FROM roles JOIN street_name_signatures USING (street_name_raw)
WHERE closure_id IS NOT NULL AND first_day IS NOT NULL AND street_signature != ''
