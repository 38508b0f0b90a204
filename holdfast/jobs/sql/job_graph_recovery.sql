WITH keys AS (
    SELECT cluster_id, path, value, substr(path, length(folder) + 1) AS name
    FROM (SELECT *, coalesce(root_path, 'app/') || coalesce(graph_dir, 'jobgraphs/') AS folder FROM ha_clusters)
    JOIN kv_snapshot ON starts_with(path, folder) WHERE folder LIKE '%/'
)
SELECT cluster_id, path, CASE WHEN regexp_full_match(name, '[0-9a-f]{32}') THEN name END AS job_id,
       CASE WHEN job_id IS NULL THEN 'BAD_KEY' WHEN coalesce(value, '') = '' THEN 'BAD_POINTER'
            WHEN file_path IS NULL THEN 'MISSING' WHEN content IS NULL THEN 'UNREADABLE' ELSE 'RECOVERED' END AS outcome,
       CASE outcome WHEN 'RECOVERED' THEN octet_length(content) END AS graph_bytes,
       CASE outcome WHEN 'RECOVERED' THEN sha256(content) END AS graph_sha256
FROM keys LEFT JOIN stored_files ON value = file_path
