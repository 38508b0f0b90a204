WITH kinds (kind, kind_no, default_dir, form) AS (
    VALUES ('status', 1, 'jobstatus/', '[0-9a-f]{32}'),
           ('graph', 2, 'jobgraphs/', '[0-9a-f]{32}'),
           ('counter', 3, 'checkpoint-counter/', '[0-9a-f]{32}'),
           ('checkpoint', 4, 'checkpoints/', '[0-9a-f]{32}(0|[1-9][0-9]{0,17})'),
           ('leader', 5, 'leader/', '(resource_manager|dispatcher|rest_server|[0-9a-f]{32}job_manager)_lock')
), folders AS (
    SELECT cluster_id, kind, kind_no, default_dir, form,
           coalesce(root_path, 'app/')
           || coalesce([status_dir, graph_dir, counter_dir, checkpoint_dir, leader_dir][kind_no], default_dir) AS folder
    FROM ha_clusters, kinds
), keys AS (
    SELECT * FROM (
        SELECT f.*, s.path, s.value, substr(s.path, length(f.folder) + 1) AS name
        FROM folders f JOIN kv_snapshot s ON starts_with(s.path, f.folder)
    )
    WHERE regexp_full_match(name, form)
)
SELECT 'fleet/' || cluster_id || '/' || default_dir || name AS new_path, cluster_id, kind, path AS old_path, value,
       count(*) OVER (PARTITION BY path) > 1 AS ambiguous
FROM keys
