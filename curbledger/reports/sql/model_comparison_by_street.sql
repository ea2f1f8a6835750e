SELECT street_signature, count(is_other_closure) AS both_days,
    count(*) FILTER (by_segment IS NULL) AS assignment_only_days,
    count(*) FILTER (by_street IS NULL) AS precision_only_days,
    count(*) FILTER (is_other_closure) AS other_closure_days, both_days / count(*) AS agreement,
    coalesce(sum(by_street), 0) AS assignment_ils, coalesce(sum(by_segment), 0) AS precision_ils
FROM paired_payouts JOIN silver_business_records USING (business_id)
GROUP BY street_signature
