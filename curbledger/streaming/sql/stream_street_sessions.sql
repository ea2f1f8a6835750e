WITH days AS (
    SELECT main_street_id, first_day,
        unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS closed_on
    FROM closure_notices
    WHERE closure_id IS NOT NULL AND main_street_id IS NOT NULL
), runs AS (
    SELECT main_street_id, closed_on, count(*) FILTER (closed_on = first_day) AS starting,
        closed_on - (row_number() OVER (PARTITION BY main_street_id ORDER BY closed_on))::INT AS run
    FROM days
    GROUP BY main_street_id, closed_on
)
SELECT main_street_id, min(closed_on) AS session_start, max(closed_on) AS session_end,
    sum(starting)::BIGINT AS notices
FROM runs
GROUP BY main_street_id, run
