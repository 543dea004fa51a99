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
SELECT document_id, manifest ->> 'collected_at' AS collected_at,
    coalesce((report ->> 'rows_before')::BIGINT, 0) AS rows_before,
    coalesce((report ->> 'rows_after')::BIGINT, 0) AS rows_after,
    coalesce((report ->> 'missing_total_before')::BIGINT, 0) AS missing_total_before,
    coalesce((report ->> 'missing_total_after')::BIGINT, 0) AS missing_total_after,
    coalesce((report ->> 'dropped_rows')::BIGINT, 0) AS dropped_rows,
    coalesce(array_to_string(report ->> '$.dropped_columns[*]', ', '), '') AS dropped_columns,
    coalesce(json_array_length(report, 'actions'), 0)::INT AS action_count,
    coalesce(array_to_string(list_transform(json_extract(report, '$.actions[*]')[:8], lambda step:
        concat(step ->> 'column', ': ', step ->> 'action', '(' || (step ->> 'value') || ')')), ' / '), '') AS action_summary
FROM (SELECT *, json_extract(manifest, 'missing_report') AS report FROM matched)
WHERE (manifest ->> 'source') = 'public_data'
