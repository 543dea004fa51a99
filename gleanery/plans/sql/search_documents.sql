WITH searches AS (
    SELECT request_id, coalesce(search_scope, 'all') AS scope,
        nfc_normalize(strip_accents(lower(coalesce(request_text, '')))) AS keyword
    FROM user_requests WHERE request_kind = 'search'
), texts AS (
    SELECT document_id, title, created_at,
        list_transform([title, display_name, content], lambda text: nfc_normalize(strip_accents(lower(text)))) AS folded
    FROM library_docs
)
SELECT request_id, document_id,
    row_number() OVER (PARTITION BY request_id ORDER BY created_at DESC NULLS LAST, document_id DESC) AS rank, title
FROM searches JOIN texts
    ON (scope <> 'content' AND (contains(folded[1], keyword) OR contains(folded[2], keyword)))
    OR (scope <> 'title' AND contains(folded[3], keyword))
QUALIFY scope <> 'recent' OR rank <= 5
