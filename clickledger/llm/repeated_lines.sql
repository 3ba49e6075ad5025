WITH lines AS ({{document_lines}}),
filled AS (
    SELECT doc_id, number,
           regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM lines
    WHERE content <> ''
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER in_text AS last_line,
           [content, lead(content) OVER in_text, lead(content, 2) OVER in_text] AS contents
    FROM filled
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY number)
), repeats AS (
    SELECT * FROM windows
    WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS removed
    FROM repeats
), remainders AS (
    SELECT doc_id, count(*) AS n_lines, count(removed) AS n_removed,
           string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL) AS kept
    FROM lines LEFT JOIN covered USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
       CASE WHEN text IS NOT NULL THEN coalesce(kept, '') END AS text
FROM documents LEFT JOIN remainders USING (doc_id)
