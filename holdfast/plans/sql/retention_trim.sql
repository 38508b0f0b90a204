WITH checkpoint_keys AS (
    SELECT * EXCLUDE (name), name[1:32] AS job_id, TRY_CAST(name[33:] AS BIGINT) AS id
    FROM (
        SELECT c.*, s.path, s.value, substr(s.path, length(c.folder) + 1) AS name
        FROM (
            SELECT *, coalesce(root_path, 'app/') || coalesce(checkpoint_dir, 'checkpoints/') AS folder
            FROM ha_clusters
        ) c
        JOIN kv_snapshot s ON starts_with(s.path, c.folder)
    )
    WHERE regexp_full_match(name, '[0-9a-f]{32}(0|[1-9][0-9]{0,17})')
)
SELECT cluster_id, job_id, id AS checkpoint_id,
       CAST(row_number() OVER (PARTITION BY cluster_id, job_id ORDER BY id DESC) AS INT) AS recency,
       path, value AS file_path, size_bytes
FROM checkpoint_keys LEFT JOIN stored_files f ON value = f.file_path
WHERE coalesce(max_retained, 1) >= 1
QUALIFY recency > coalesce(max_retained, 1)
