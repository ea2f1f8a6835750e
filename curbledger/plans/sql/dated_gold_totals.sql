WITH days AS (
    SELECT 'gold_payout_' || model || '_2023' AS table_name, date FROM all_payouts
    UNION ALL
    SELECT 'gold_audit_' || model || '_unmatched', date FROM all_audits
)
SELECT replace(table_name, '_2023', '') AS stem, row_count, total_ils,
    min(date) AS first_date, max(date) AS last_date
FROM gold_layer_run LEFT JOIN days USING (table_name)
GROUP BY ALL
