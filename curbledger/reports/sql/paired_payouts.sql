SELECT business_id, date, a.payout_ils AS by_street, p.payout_ils AS by_segment,
    a.closure_id != p.closure_id AS is_other_closure
FROM gold_payout_assignment AS a FULL JOIN gold_payout_precision AS p USING (business_id, date)
