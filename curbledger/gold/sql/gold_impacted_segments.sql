WITH chained AS (
    SELECT *
    FROM chain_candidates
    WHERE segment_id IS NOT NULL AND (start_anchor IS NULL OR end_anchor IS NULL
        OR place BETWEEN start_anchor AND end_anchor OR place BETWEEN end_anchor AND start_anchor)
    QUALIFY row_number() OVER (
        PARTITION BY closure_id, affected_date, segment_id
        ORDER BY street_role, street_signature, feature_index) = 1
), fallback AS (
    SELECT *
    FROM chain_candidates
    ANTI JOIN chained AS winners USING (closure_id, affected_date, street_signature)
    ANTI JOIN chained AS claimed USING (closure_id, affected_date, segment_id)
    WHERE segment_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY closure_id, affected_date, segment_id
        ORDER BY street_role, street_signature, feature_index) = 1
)
SELECT closure_id, affected_date, segment_id, closure_start_ts, closure_end_ts,
    closed_street_id AS main_street_id, street_signature AS main_street_signature,
    street_name_raw AS main_street_name_raw, segment_mid_x, segment_mid_y
FROM (SELECT * FROM chained UNION ALL SELECT * FROM fallback)
