WITH typed AS (
    SELECT DISTINCT fetch_id, regexp_replace(url, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS stripped,
        if(regexp_matches(stripped, '^https?://'), stripped, 'https://' || stripped) AS complete,
        regexp_extract(complete, '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts,
        trim(regexp_replace(parts['host'] || parts['path'], '[^0-9a-zA-Z가-힣_-]+', '_', 'g'), '_') AS folder
    FROM web_fetches
)
SELECT fetch_id, parts['host'] <> '' AS is_valid, if(is_valid, complete, NULL) AS source_url,
    nullif(parts['host'], '') AS host,
    if(is_valid, coalesce(nullif(left(lower(folder), 90), ''), 'web_page'), NULL) AS slug
FROM typed
