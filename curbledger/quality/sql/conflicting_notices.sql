SELECT closure_id, count(*) AS notices,
    concat_ws(', ',
        IF(count(DISTINCT main_street_id) > 1, 'street', NULL),
        IF(count(DISTINCT closure_start_ts) > 1, 'start', NULL),
        IF(count(DISTINCT closure_end_ts) > 1, 'end', NULL),
        IF(count(DISTINCT t_sug) > 1, 'category', NULL)) AS differ_in,
    min(first_day) AS first_day, max(last_day) AS last_day
FROM closure_notices
WHERE closure_id IS NOT NULL
GROUP BY closure_id
HAVING differ_in != ''
