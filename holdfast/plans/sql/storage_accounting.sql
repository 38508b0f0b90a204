WITH named AS (SELECT value AS name FROM kv_snapshot UNION SELECT unnest(refs) FROM stored_files),
charged AS (
    SELECT coalesce(cluster_id, -1) AS cluster_id, kind, size_bytes, written_at,
           NOT EXISTS (SELECT 1 FROM named WHERE name = file_path) AS unnamed
    FROM stored_files LEFT JOIN ha_clusters ON storage_dir <> '' AND starts_with(file_path, storage_dir)
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY length(storage_dir) DESC, cluster_id) = 1
)
SELECT cluster_id, kind, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       count(*) FILTER (unnamed) AS unreferenced_files,
       CAST(sum(if(unnamed, size_bytes, 0)) AS BIGINT) AS unreferenced_bytes, min(written_at) AS oldest_at
FROM charged GROUP BY cluster_id, kind
