SELECT document_id,
    row_number() OVER (ORDER BY d.created_at DESC NULLS LAST, document_id DESC) AS position,
    row_number() OVER (PARTITION BY category_id ORDER BY d.created_at DESC NULLS LAST, document_id DESC)
        AS category_position,
    title, category_id, coalesce(category_name, '미분류') AS category_name,
    coalesce(strftime(d.created_at, '%Y-%m-%d %H:%M'), '알 수 없음') AS saved_at, title ILIKE '%.csv' AS is_csv
FROM library_docs AS d LEFT JOIN categories USING (category_id)
