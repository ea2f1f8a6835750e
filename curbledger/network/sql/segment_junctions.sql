WITH typed AS (
    SELECT segment_id, shape_length_m,
        list_transform([k_rechov, ms_merechov, ms_lerechov], lambda t:
            IF(regexp_full_match(t, '\s*[+-]?\d+\s*'), try_cast(t AS BIGINT), NULL)) AS ids
    FROM silver_street_segments
)
SELECT segment_id, shape_length_m, ids[1] AS street_id,
    [least(ids[1], c) || ' ' || greatest(ids[1], c) FOR c IN ids[2:] IF c != 0] AS junctions
FROM typed
WHERE ids[1] IS NOT NULL
