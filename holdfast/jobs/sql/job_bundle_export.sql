WITH RECURSIVE folders AS (
    SELECT cluster_id, 'graph' AS kind, coalesce(root_path, 'app/') || coalesce(graph_dir, 'jobgraphs/') AS folder,
           '[0-9a-f]{32}' AS form
    FROM ha_clusters
    UNION ALL
    SELECT cluster_id, 'checkpoint', coalesce(root_path, 'app/') || coalesce(checkpoint_dir, 'checkpoints/'),
           '[0-9a-f]{32}(0|[1-9][0-9]{0,17})'
    FROM ha_clusters
), pointers AS (
    SELECT cluster_id, substr(path, length(folder) + 1, 32) AS job_id, value
    FROM folders JOIN kv_snapshot ON starts_with(path, folder)
    WHERE regexp_full_match(substr(path, length(folder) + 1), form)
    QUALIFY bool_or(kind = 'graph') OVER (PARTITION BY cluster_id, job_id)
), needs AS (
    SELECT cluster_id, job_id, value AS name FROM pointers
    UNION
    SELECT cluster_id, job_id, unnest(refs) FROM needs JOIN stored_files ON name = file_path
), sizes AS (
    SELECT cluster_id, job_id, count(size_bytes) AS files, sum(size_bytes) AS total_bytes,
           sum(size_bytes) FILTER (users > 1) AS shared_bytes, count(name) - count(size_bytes) AS missing
    FROM (SELECT *, count(*) OVER (PARTITION BY name) AS users FROM needs) LEFT JOIN stored_files ON name = file_path
    GROUP BY cluster_id, job_id
), jobs AS (
    SELECT cluster_id, job_id, bool_and(content IS NOT NULL) AS readable
    FROM pointers LEFT JOIN stored_files ON value = file_path
    GROUP BY cluster_id, job_id
)
SELECT cluster_id, job_id, files, CAST(coalesce(total_bytes, 0) AS BIGINT) AS total_bytes,
       CAST(coalesce(shared_bytes, 0) AS BIGINT) AS shared_bytes, missing, readable AND missing = 0 AS exported
FROM jobs JOIN sizes USING (cluster_id, job_id)
