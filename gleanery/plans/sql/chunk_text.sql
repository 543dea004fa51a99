SELECT doc_id, generate_subscripts(chunks, 1)::INT AS chunk_index, unnest(chunks) AS chunk
FROM (
    SELECT doc_id, CASE WHEN length(text) <= 500 THEN [text] ELSE list_filter(
        list_transform(range(0, length(text) - 100, 400),
            lambda start: regexp_replace(substr(text, start + 1, 500), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')),
        lambda piece: piece <> '') END AS chunks
    FROM documents
)
