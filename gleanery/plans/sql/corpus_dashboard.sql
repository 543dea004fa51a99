WITH span AS (
    SELECT least(8, greatest(3, count(*))) AS bins, min(length(content)) AS least_length,
        if(least_length = max(length(content)), 0.5, 0)::DOUBLE AS margin,
        least_length - margin AS low, max(length(content)) + margin AS high
    FROM library_docs HAVING count(*) > 0
), binned AS (
    SELECT (SELECT least(bins, 1 + floor(bins * (length(content) - low) / (high - low))) FROM span) AS hit
    FROM library_docs
)
SELECT 'total' AS section, 'documents' AS label, count(*) AS value FROM library_docs
UNION ALL SELECT 'total', 'categories', count(*) FROM categories
UNION ALL SELECT 'total', 'csv_documents', count(*) FROM library_docs WHERE title ILIKE '%.csv'
UNION ALL SELECT 'total', 'characters', coalesce(sum(length(content)), 0)::BIGINT FROM library_docs
UNION ALL SELECT 'day', strftime(created_at, '%Y-%m-%d'), count(*) FROM library_docs WHERE created_at IS NOT NULL GROUP BY 2
UNION ALL SELECT 'length', bin::VARCHAR, count(hit)
    FROM (SELECT unnest(generate_series(1, bins)) AS bin FROM span) LEFT JOIN binned ON hit = bin GROUP BY bin
