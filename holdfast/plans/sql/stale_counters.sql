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
), jobs AS (
    SELECT cluster_id, job_id, max(id) AS latest_id,
           coalesce(root_path, 'app/') || coalesce(counter_dir, 'checkpoint-counter/') || job_id AS counter_path
    FROM checkpoint_keys GROUP BY ALL
)
SELECT cluster_id, job_id, latest_id,
       CASE WHEN path IS NULL THEN 0 WHEN regexp_full_match(value, '[0-9]{1,18}') THEN CAST(value AS BIGINT) END
       AS next_id,
       CASE WHEN path IS NULL THEN 'NO_COUNTER' WHEN next_id IS NULL THEN 'UNREADABLE'
            WHEN next_id <= latest_id THEN 'BEHIND' END AS finding
FROM jobs LEFT JOIN kv_snapshot ON path = counter_path
WHERE finding IS NOT NULL
