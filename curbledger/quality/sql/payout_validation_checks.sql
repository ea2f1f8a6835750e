WITH repeats AS (
    SELECT model FROM all_payouts GROUP BY model, business_id, date HAVING count(*) > 1
), figures AS (
    SELECT m.model, count(date) AS row_count, min(date) AS first_date, max(date) AS last_date,
        max(payout_ils) AS max_payout_ils, coalesce(sum(payout_ils), 0) AS total_payout_ils,
        (SELECT count(*) FROM repeats WHERE repeats.model = m.model) AS repeated_business_days,
        (SELECT 365 * count(*) FROM silver_businesses) AS row_limit
    FROM payout_models AS m LEFT JOIN all_payouts USING (model)
    GROUP BY m.model
)
SELECT *, row_count > row_limit AS rows_warning, total_payout_ils > 1e10 AS total_warning
FROM figures
