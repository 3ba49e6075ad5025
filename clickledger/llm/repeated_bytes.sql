WITH texts AS (
    SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS bytes
    FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(bytes))) AS place, unnest(bytes) AS byte FROM texts
), windows AS (
    SELECT *,
           CASE WHEN count(*) OVER ahead = 100 THEN unhex(string_agg(byte, '') OVER ahead) END AS run
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING)
), judged AS (
    SELECT doc_id, place, byte, run IS NOT NULL AND row_number() OVER alike > 1 AS is_repeat
    FROM windows
    WINDOW alike AS (PARTITION BY run ORDER BY doc_id, place)
), covered AS (
    SELECT *, bool_or(is_repeat) OVER behind AS removed
    FROM judged
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING)
), marked AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER in_text AS opens_span
    FROM covered
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens_span) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
