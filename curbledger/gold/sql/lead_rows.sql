SELECT *
FROM settled_days
QUALIFY row_number() OVER (
    PARTITION BY closure_id, affected_date ORDER BY street_role, street_signature) = 1
