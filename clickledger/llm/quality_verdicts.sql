WITH texts AS (
    SELECT doc_id, [source] AS host, coalesce(text, '') AS body, [md5(text)] AS content,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT doc_id, place, [word, lead(word) OVER in_text, lead(word, 2) OVER in_text] AS triple
    FROM places
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeated_places AS (
    SELECT doc_id, unnest(range(place, place + 3)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeat_words FROM repeated_places GROUP BY doc_id
), lines AS (
    SELECT doc_id, host, content, line,
           len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
           regexp_replace(
               regexp_replace(lower(line), '[[:punct:][:space:]]', '', 'g'), '[0-9]', '0', 'g'
           ) AS plain
    FROM ({{document_lines}}) JOIN texts USING (doc_id)
    WHERE line_words > 0
), hosts AS (
    SELECT host, count(DISTINCT content) AS host_documents FROM texts GROUP BY host
), boilerplate AS (
    SELECT host, plain, true AS removed
    FROM lines JOIN hosts USING (host)
    WHERE plain <> ''
    GROUP BY host, plain, host_documents
    HAVING count(DISTINCT content) > 5 AND 100 * count(DISTINCT content) > host_documents
), line_measures AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS dup_lines, count(removed) AS removed_lines,
           CAST(sum(line_words) FILTER (removed) AS BIGINT) AS removed_words
    FROM lines LEFT JOIN boilerplate USING (host, plain)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(dup_lines, 0) AS n_dup_lines, coalesce(repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND n_words - coalesce(removed_words, 0) >= 50
           AND 100 * coalesce(removed_words, 0) <= 50 * n_words AS kept,
       coalesce(removed_words, 0) AS n_removed_words, coalesce(removed_lines, 0) AS n_removed_lines
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN line_measures USING (doc_id)
