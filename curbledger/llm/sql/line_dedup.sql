WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents WHERE text != ''
), matches AS (
    SELECT later.*, earlier.doc_id AS origin, later.place - earlier.place AS shift
    FROM lines AS later JOIN lines AS earlier ON later.line = earlier.line
        AND (earlier.doc_id, earlier.place) < (later.doc_id, later.place)
), runs AS (
    SELECT DISTINCT doc_id, min(place) AS first_place, max(place) AS last_place
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY doc_id, origin, shift ORDER BY place) AS run
        FROM matches
    )
    GROUP BY doc_id, origin, shift, run HAVING bool_or(regexp_matches(line, '[^\x20\x09-\x0D]'))
), maximal AS (
    SELECT * FROM runs AS own WHERE 1 = (
        SELECT count(*) FROM runs
        WHERE doc_id = own.doc_id AND first_place <= own.first_place AND last_place >= own.last_place
    )
), judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM maximal WHERE doc_id = lines.doc_id AND place BETWEEN first_place AND last_place
    ) AS removed
    FROM lines
)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (removed) AS n_removed,
    (SELECT count(*) FROM maximal WHERE maximal.doc_id = documents.doc_id) AS n_runs,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
