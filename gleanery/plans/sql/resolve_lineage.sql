WITH manifests AS (
    SELECT metadata_path AS manifest_path, TRY_CAST(manifest_json AS JSON) AS manifest
    FROM run_manifests WHERE json_type(manifest) = 'OBJECT'
), matched AS (
    SELECT * FROM library_docs LEFT JOIN manifests ON metadata_path = manifest_path OR title IN (
        regexp_extract(coalesce(manifest ->> 'processed_file', ''), '[^/]*$'),
        concat(manifest ->> 'title', '.csv'), concat(manifest ->> 'title', '.txt'))
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY metadata_path IS DISTINCT FROM manifest_path,
        manifest_path NOT LIKE 'data/processed/web/%', manifest_path NOT LIKE 'data/processed/kaggle/%', manifest_path) = 1
)
SELECT document_id, found[1] AS rule, found[2] AS source, found[3] AS origin, coalesce(found[4], '') AS processed_file
FROM (
    SELECT document_id, 'https://www.hub.example/datasets/' AS hub, nullif(manifest ->> 'url', '') AS url, CASE
        WHEN source_type <> '' THEN ['stored', source_type, coalesce(nullif(source_url, ''), nullif(file_path, ''), title),
            coalesce(nullif(processed_path, ''), file_path)]
        WHEN title = 'customer_churn.csv' THEN ['bundled', 'seed_csv', 'data/' || title, 'data/' || title]
        WHEN (manifest ->> 'source') = 'web'
            THEN ['manifest', 'crawl', coalesce(url, '알 수 없음'), manifest ->> 'processed_file']
        WHEN (manifest ->> 'source') = 'kaggle'
            THEN ['manifest', 'kaggle', coalesce(url, concat(hub, manifest ->> 'dataset_id')), manifest ->> 'processed_file']
        WHEN ends_with(title, '_processed.csv') THEN ['name', 'kaggle', hub || replace(left(title, -14), '__', '/')]
        ELSE ['fallback', 'upload', title] END AS found
    FROM matched
)
