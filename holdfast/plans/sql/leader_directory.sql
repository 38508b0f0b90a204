WITH locks AS (
    SELECT cluster_id, holder, string_split(value, ' ') AS parts, substr(path, length(folder) + 1) AS name
    FROM (SELECT *, coalesce(root_path, 'app/') || coalesce(leader_dir, 'leader/') AS folder FROM ha_clusters)
    JOIN kv_snapshot ON starts_with(path, folder) WHERE holder IS NOT NULL
)
SELECT cluster_id, regexp_extract(name, '^([0-9a-f]{32})?(.*)_lock$', 2) AS role,
       nullif(regexp_extract(name, '^[0-9a-f]{32}'), '') AS job_id, holder,
       CASE WHEN len(parts) = 2 AND NOT list_contains(parts, '') THEN parts[1] END AS address,
       CASE WHEN address IS NOT NULL THEN parts[2] END AS token, coalesce(address <> 'unknown', false) AS confirmed
FROM locks WHERE regexp_full_match(name, '(resource_manager|dispatcher|rest_server|[0-9a-f]{32}job_manager)_lock')
