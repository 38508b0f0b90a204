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
), records AS (
    SELECT cluster_id, 'leader' AS kind, role, NULL AS job_id, NULL AS version_id, role || '_lock' AS name
    FROM ha_clusters, unnest(['resource_manager', 'dispatcher', 'rest_server']) r (role)
    UNION ALL
    SELECT cluster_id, kind, NULL, job_id, NULL, job_id FROM job_catalog, unnest(['status', 'graph', 'counter']) k (kind)
    UNION ALL
    SELECT cluster_id, 'leader', 'job_manager', job_id, NULL, job_id || 'job_manager_lock' FROM job_catalog
    UNION ALL
    SELECT DISTINCT j.cluster_id, 'checkpoint', NULL, job_id, checkpoint_id, job_id || checkpoint_id
    FROM job_catalog j JOIN completed_checkpoints USING (job_id)
)
SELECT cluster_id, kind, role, job_id, version_id, folder || name AS path
FROM records JOIN folders USING (cluster_id, kind)
