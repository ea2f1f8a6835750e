SELECT closure_id, affected_date, street_signature, street_role, closure_start_ts, closure_end_ts,
    main_street_id, start_cross_street_id, end_cross_street_id, street_name_raw,
    t_sug, k_sug, k_sgira, shaot, sw_laila
FROM notice_days
QUALIFY row_number() OVER (
    PARTITION BY closure_id, affected_date, street_signature
    ORDER BY street_role, duration_sec DESC NULLS LAST, closure_start_ts, closure_end_ts,
        main_street_id, start_cross_street_id, end_cross_street_id, street_name_raw,
        t_sug, k_sug, k_sgira, shaot, sw_laila) = 1
