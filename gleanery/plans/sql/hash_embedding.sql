WITH texts AS (
    SELECT doc_id, regexp_replace(lower(text), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS plain FROM documents
), tokens AS (
    SELECT doc_id, unnest(regexp_extract_all(plain, '[^\s\pZ]+')
        || regexp_extract_all(plain, '(?s)..') || regexp_extract_all(substr(plain, 2), '(?s)..')) AS token
    FROM texts
), buckets AS (
    SELECT doc_id, (('0x' || left(sha256(token), 8))::BIGINT % 384)::INT AS bucket, sum(n) AS hits
    FROM (SELECT doc_id, token, count(*) AS n FROM tokens GROUP BY ALL) GROUP BY ALL
)
SELECT doc_id, bucket, hits / sqrt(sum(hits * hits) OVER (PARTITION BY doc_id)) AS weight FROM buckets
