SELECT closure_id, affected_date, street_signature, street_role, closure_start_ts, closure_end_ts,
    main_street_id, t_sug, loaded_at
FROM {{silver_closures_daily typed_notices=latest_notices}}
JOIN (SELECT DISTINCT closure_id, bronze_ingested_at_utc AS loaded_at FROM latest_notices)
    USING (closure_id)
