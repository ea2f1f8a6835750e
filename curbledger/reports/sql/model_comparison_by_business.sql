SELECT business_id, count(by_street) AS assignment_days, count(by_segment) AS precision_days,
    count(is_other_closure) AS shared_days,
    coalesce(sum(by_street), 0) AS assignment_ils, coalesce(sum(by_segment), 0) AS precision_ils,
    max(coalesce(by_street, by_segment)) * (assignment_days - precision_days) AS difference_ils,
    CASE sign(difference_ils) WHEN 1 THEN 'assignment' WHEN -1 THEN 'precision' ELSE 'equal' END
        AS better_model
FROM paired_payouts
GROUP BY business_id
