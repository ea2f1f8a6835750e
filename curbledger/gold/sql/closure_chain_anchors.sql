SELECT closure_id, affected_date, street_signature,
    IF(closed_street_id IS NULL, 'signature', 'id') AS matched_by,
    count(feature_index) AS candidate_count, axis, start_anchor, end_anchor
FROM chain_candidates
GROUP BY ALL
