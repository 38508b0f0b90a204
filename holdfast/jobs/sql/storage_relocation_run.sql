WITH moves AS (
    SELECT f.*, cluster_id,
           coalesce('depot://' || cluster_id || '/' || substr(file_path, length(storage_dir) + 1), file_path) AS new_path
    FROM stored_files f LEFT JOIN ha_clusters c ON storage_dir != '' AND starts_with(file_path, storage_dir)
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY length(storage_dir) DESC, cluster_id) = 1
), lists AS (
    SELECT r.file_path, list(coalesce(new_path, ref) ORDER BY place) AS refs
    FROM (SELECT file_path, unnest(refs) AS ref, generate_subscripts(refs, 1) AS place FROM stored_files) r
    LEFT JOIN moves m ON m.file_path = ref
    GROUP BY r.file_path
), pointed AS (
    SELECT coalesce(new_path, value) AS new_path, count(*) AS pointers
    FROM kv_snapshot LEFT JOIN moves ON file_path = value GROUP BY 1
)
SELECT file_path AS old_path, cluster_id, new_path, coalesce(l.refs, m.refs) AS refs,
       sha256(content) AS content_sha256, coalesce(pointers, 0) AS pointers
FROM moves m LEFT JOIN lists l USING (file_path) LEFT JOIN pointed USING (new_path)
