WITH spans AS (
    SELECT main_street_id, closure_id, least(closure_start_ts, closure_end_ts) AS opens,
        greatest(closure_start_ts, closure_end_ts) AS closes
    FROM closure_notices
    WHERE closure_id IS NOT NULL AND main_street_id IS NOT NULL AND duration_sec != 0
), pieces AS (
    SELECT *, date_diff(
        'second', moment, lead(moment) OVER (PARTITION BY main_street_id ORDER BY moment)) AS secs
    FROM (SELECT DISTINCT main_street_id, unnest([opens, closes]) AS moment FROM spans)
), covered AS (
    SELECT main_street_id, moment, secs, count(DISTINCT closure_id) AS active
    FROM pieces JOIN spans USING (main_street_id)
    WHERE opens <= moment AND moment < closes
    GROUP BY ALL
), counts AS (
    SELECT main_street_id, count(DISTINCT closure_id) AS closures FROM spans GROUP BY ALL
)
SELECT main_street_id, closures, sum(secs)::BIGINT AS closed_sec,
    sum(IF(active >= 2, secs, 0))::BIGINT AS overlap_sec, max(active) AS peak_closures,
    first(moment ORDER BY active DESC, moment) AS peak_start_ts
FROM covered JOIN counts USING (main_street_id)
GROUP BY ALL
