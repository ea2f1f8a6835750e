WITH days AS (
    SELECT closure_id, street_signature, date, coalesce(
        min(audit_reason) FILTER (audit_reason != 'MATCHED_STREET_BUT_NO_ELIGIBLE_BUSINESSES'),
        min(audit_reason)) AS reason
    FROM gold_audit_assignment
    GROUP BY closure_id, street_signature, date
)
SELECT closure_id, street_signature, reason AS audit_reason, count(*) AS days,
    min(date) AS first_date, max(date) AS last_date
FROM days
GROUP BY ALL
