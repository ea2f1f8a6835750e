SELECT 'assignment' AS model, closure_id, date, audit_reason FROM gold_audit_assignment
UNION ALL
SELECT 'precision', closure_id, date, audit_reason FROM gold_audit_precision
