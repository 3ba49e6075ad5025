SELECT doc_id, unnest(range(len(parts))) AS number, unnest(parts) AS line
FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
