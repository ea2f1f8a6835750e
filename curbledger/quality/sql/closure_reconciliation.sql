WITH closed AS (
    SELECT model, closure_id, count(DISTINCT affected_date) AS closed_days
    FROM settled_days JOIN payout_models ON true
    GROUP BY ALL
), paid AS (
    SELECT model, closure_id, count(*) AS payouts, count(DISTINCT date) AS dates,
        sum(payout_ils) AS total
    FROM all_payouts
    GROUP BY ALL
), audited AS (
    SELECT model, closure_id, count(*) AS audits FROM all_audits GROUP BY ALL
)
SELECT model, closure_id, closed_days, coalesce(payouts, 0) AS payout_rows,
    coalesce(dates, 0) AS paid_days, coalesce(total, 0) AS paid_ils,
    coalesce(audits, 0) AS audit_rows,
    CASE WHEN payouts IS NULL THEN 'unpaid' WHEN dates = closed_days THEN 'paid' ELSE 'partly_paid'
    END AS status
FROM closed LEFT JOIN paid USING (model, closure_id) LEFT JOIN audited USING (model, closure_id)
