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
SELECT document_id,
    CASE WHEN manifest_path IS NULL THEN 'none' WHEN metadata_path = manifest_path THEN 'path' ELSE 'title' END
        AS matched_by,
    manifest_path, manifest ->> 'source' AS source, manifest ->> 'processed_file' AS processed_file
FROM matched
