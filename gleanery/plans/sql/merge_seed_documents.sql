WITH seeds AS (
    SELECT edit_id, title, legacy_title, new_name, category_id, file_path,
        regexp_replace(content, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS text
    FROM catalog_edits WHERE edit_kind = 'bundle' AND title IS NOT NULL AND text <> ''
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY edited_at DESC, edit_id DESC) = 1
), claims AS (
    SELECT edit_id, document_id, d.title <> s.title AS by_former_title
    FROM seeds AS s JOIN library_docs AS d ON d.title IN (s.title, s.legacy_title)
    QUALIFY row_number() OVER (PARTITION BY edit_id ORDER BY by_former_title, document_id) = 1
), granted AS (
    FROM claims QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY by_former_title, edit_id) = 1
), merged AS (
    SELECT s.title, document_id AS stored_id, d AS old,
        coalesce(nullif(d.display_name, ''), s.new_name) AS display_name, s.text AS content, s.category_id,
        coalesce(nullif(d.source_type, ''), 'seed_csv') AS source_type,
        coalesce(nullif(d.source_url, ''), s.file_path) AS source_url,
        coalesce(nullif(d.file_path, ''), s.file_path) AS file_path,
        coalesce(nullif(d.processed_path, ''), s.file_path) AS processed_path
    FROM seeds AS s LEFT JOIN granted USING (edit_id) LEFT JOIN library_docs AS d USING (document_id)
)
SELECT title, stored_id,
    CASE WHEN stored_id IS NULL THEN 'inserted'
        WHEN (title, display_name, content, category_id, source_type, source_url, file_path, processed_path)
            IS NOT DISTINCT FROM (old.title, old.display_name, old.content, old.category_id, old.source_type,
                old.source_url, old.file_path, old.processed_path) THEN 'unchanged'
        ELSE 'changed' END AS outcome,
    * EXCLUDE (title, stored_id, old)
FROM merged
