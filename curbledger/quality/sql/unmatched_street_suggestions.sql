WITH spelt AS (
    -- DuckDB counts edits in bytes, so each Hebrew letter is replaced by a Latin one.
    SELECT DISTINCT street_signature, translate(
        street_signature,
        'אבגדהוזחטיךכלםמןנסעףפץצקרשת',
        'abcdefghijklmnopqrstuvwxyzA') AS ascii
    FROM street_name_signatures
    WHERE street_signature != '0'
), known AS (
    SELECT * FROM spelt SEMI JOIN silver_street_segments USING (street_signature)
), unmatched AS (
    SELECT street_signature, ascii, count(DISTINCT closure_id) AS closures
    FROM silver_closures_daily
    JOIN spelt USING (street_signature)
    ANTI JOIN known USING (street_signature)
    GROUP BY ALL
), closest AS (
    SELECT u.street_signature, k.street_signature AS candidate,
        levenshtein(u.ascii, k.ascii) AS edits
    FROM unmatched AS u JOIN known AS k ON levenshtein(u.ascii, k.ascii) <= 2
    QUALIFY edits = min(edits) OVER (PARTITION BY u.street_signature)
)
SELECT street_signature, closures, min(candidate) AS suggestion, min(edits)::INT AS edit_distance,
    count(candidate) AS tied_suggestions
FROM unmatched LEFT JOIN closest USING (street_signature)
GROUP BY ALL
