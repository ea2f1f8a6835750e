SELECT model, audit_reason, count(*) AS rows_count, count(DISTINCT closure_id) AS closures,
    count(*) / sum(count(*)) OVER (PARTITION BY model) AS share,
    (row_number() OVER (PARTITION BY model ORDER BY count(*) DESC, audit_reason))::INT AS position
FROM all_audits
GROUP BY model, audit_reason
