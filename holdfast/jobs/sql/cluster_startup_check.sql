WITH layouts AS (
    SELECT cluster_id, storage_dir,
           root || coalesce(status_dir, 'jobstatus/') AS status_folder,
           root || coalesce(graph_dir, 'jobgraphs/') AS graph_folder,
           root || coalesce(counter_dir, 'checkpoint-counter/') AS counter_folder,
           root || coalesce(checkpoint_dir, 'checkpoints/') AS checkpoint_folder,
           root || coalesce(leader_dir, 'leader/') AS leader_folder,
           coalesce(max_retained, 1) AS retention
    FROM (SELECT *, coalesce(root_path, 'app/') AS root FROM ha_clusters)
)
SELECT * EXCLUDE (storage_dir),
       CASE WHEN NOT (status_folder LIKE '%/' AND graph_folder LIKE '%/' AND counter_folder LIKE '%/'
                      AND checkpoint_folder LIKE '%/') THEN 'BAD_FOLDER'
            WHEN retention < 1 THEN 'BAD_RETENTION' WHEN coalesce(storage_dir, '') = '' THEN 'NO_STORAGE' END AS problem,
       count(*) OVER (PARTITION BY graph_folder) > 1 AS shares_graphs
FROM layouts
