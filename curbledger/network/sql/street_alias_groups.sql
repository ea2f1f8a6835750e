WITH RECURSIVE mentions AS (
    SELECT try_cast(k_rechov AS BIGINT) AS street_id, street_signature
    FROM silver_street_segments
    WHERE regexp_full_match(k_rechov, '\s*[+-]?\d+\s*')
    UNION
    SELECT business_k_rechov, street_signature FROM silver_business_records
), links AS (
    SELECT * FROM mentions WHERE street_id != 0 AND street_signature != '0'
), reached (street_id, street_signature) AS (
    SELECT * FROM links
    UNION
    SELECT b.street_id, reached.street_signature
    FROM reached
    JOIN links AS a USING (street_id)
    JOIN links AS b ON b.street_signature = a.street_signature
)
SELECT street_signature, min(street_id) AS group_id, count(*) AS group_street_ids,
    count(*) OVER (PARTITION BY min(street_id)) AS group_signatures
FROM reached
GROUP BY street_signature
