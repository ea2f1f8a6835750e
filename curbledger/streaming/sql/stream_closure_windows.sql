SELECT date_trunc('week', closure_start_ts)::DATE - days_back AS window_start,
    t_sug AS closure_category, count(*) AS notices,
    count(*) FILTER (bronze_ingested_at_utc > closure_start_ts + INTERVAL 24 HOUR) AS late_notices,
    max(duration_sec) AS longest_sec
FROM closure_notices, unnest([0, 7, 14, 21]) AS offsets (days_back)
WHERE closure_start_ts IS NOT NULL
GROUP BY ALL
