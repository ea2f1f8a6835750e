WITH audit AS (
    SELECT *, count(*) OVER (PARTITION BY street_signature, audit_reason, street_name) AS uses
    FROM gold_audit_precision
)
SELECT street_signature, audit_reason, count(*) AS audit_rows,
    count(DISTINCT closure_id) AS closures, count(DISTINCT date) AS days,
    count(DISTINCT segment_id) AS segments, min(date) AS first_date, max(date) AS last_date,
    first(street_name ORDER BY uses DESC, street_name) AS usual_name,
    street_signature IN (SELECT street_signature FROM silver_street_segments) AS in_segments,
    street_signature IN (SELECT street_signature FROM silver_businesses) AS in_businesses
FROM audit
GROUP BY street_signature, audit_reason
