SELECT row_number() OVER (ORDER BY count(document_id) DESC, c.category_id NULLS LAST)::INT AS rank,
    c.category_id, coalesce(c.category_name, '미분류') AS category_name, count(document_id) AS document_count
FROM categories AS c FULL JOIN library_docs AS d ON c.category_id = d.category_id
GROUP BY c.category_id, c.category_name
