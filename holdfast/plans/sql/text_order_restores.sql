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
), ordered AS (
    SELECT *, CAST(max(CAST(id AS VARCHAR)) OVER (PARTITION BY cluster_id, job_id) AS BIGINT) AS text_latest
    FROM checkpoint_keys
)
SELECT cluster_id, job_id, max(id) AS numeric_latest, text_latest, count(*) AS newer_skipped
FROM ordered WHERE id > text_latest GROUP BY ALL
