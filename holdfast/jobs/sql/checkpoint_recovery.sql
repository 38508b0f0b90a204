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
SELECT cluster_id, job_id, count(*) AS expected, count(content) AS found, expected = found AS recoverable,
       CASE WHEN expected = found THEN max(id) END AS restore_version,
       CASE WHEN expected = found THEN arg_max(sha256(content), id) END AS restore_sha256
FROM checkpoint_keys LEFT JOIN stored_files ON value = file_path GROUP BY cluster_id, job_id
