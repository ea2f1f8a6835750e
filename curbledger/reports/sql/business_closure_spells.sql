WITH days AS (
    SELECT *, date - (row_number() OVER (PARTITION BY business_id ORDER BY date))::INT AS spell
    FROM gold_payout_precision
)
SELECT business_id, min(date) AS spell_start, max(date) AS spell_end, count(*) AS days,
    count(DISTINCT closure_id) AS closures, sum(payout_ils) AS total_ils,
    (min(date) - lag(max(date)) OVER (PARTITION BY business_id ORDER BY spell) - 1)::INT
        AS open_days_before
FROM days
GROUP BY business_id, spell
