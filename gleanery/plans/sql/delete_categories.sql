SELECT document_id, if(deleted, NULL, category_id) AS category_id, if(deleted, NULL, category_name) AS category_name,
    deleted IS TRUE AS was_detached
FROM library_docs LEFT JOIN (
    SELECT category_id, category_name,
        category_id IN (SELECT category_id FROM catalog_edits WHERE edit_kind = 'delete_category') AS deleted
    FROM categories
) USING (category_id)
