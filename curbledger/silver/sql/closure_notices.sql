SELECT closure_id, main_street_id, start_cross_street_id, end_cross_street_id,
    closure_start_ts, closure_end_ts, first_day, last_day, duration_sec, t_sug,
    bronze_ingested_at_utc
FROM typed_notices
