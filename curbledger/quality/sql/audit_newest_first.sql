SELECT row_number() OVER (ORDER BY date DESC, closure_id, street_signature, audit_reason)
    AS position, *
FROM gold_audit_assignment
ORDER BY position
