WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
        len(words) AS n_words
    FROM worded
), windows AS (
    SELECT doc_id, place, width, n_words, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    )) AS digest
    FROM placed JOIN (SELECT 50 << range AS width FROM range(24)) ON width <= n_words
), copied AS (
    SELECT doc_id, place, width FROM windows WHERE place + width - 1 <= n_words
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY digest)
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM copied WHERE width = 50
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256,
    coalesce((SELECT max(width) FROM copied WHERE copied.doc_id = worded.doc_id), 0) AS longest_copy
FROM worded LEFT JOIN kept USING (doc_id)
