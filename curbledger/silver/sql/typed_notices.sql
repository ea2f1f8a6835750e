WITH parsed AS (
    SELECT *,
        list_transform([id, id_rechov, me_k_rechov, ad_k_rechov], lambda t:
            IF(regexp_full_match(t, '\s*[+-]?\d+\s*'), try_cast(t AS BIGINT), NULL)) AS ids,
        list_transform([trim(tr_from, ' '), trim(tr_to, ' ')], lambda t:
            IF(regexp_full_match(t, '\d\d/\d\d/\d{4} \d\d?:\d\d'),
                try_strptime(t, '%d/%m/%Y %H:%M'), NULL)) AS times
    FROM street_closures
)
SELECT *, ids[1] AS closure_id, ids[2] AS main_street_id,
    ids[3] AS start_cross_street_id, ids[4] AS end_cross_street_id,
    times[1] AS closure_start_ts, coalesce(times[2], times[1]) AS closure_end_ts,
    list_min(times)::DATE AS first_day, list_max(times)::DATE AS last_day,
    date_diff('second', closure_start_ts, closure_end_ts) AS duration_sec
FROM parsed
