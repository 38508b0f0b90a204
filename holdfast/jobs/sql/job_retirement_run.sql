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
), ended AS (
    SELECT * FROM job_catalog WHERE last_status IN ('FINISHED', 'FAILED', 'CANCELED')
), deleted AS (
    SELECT job_id, kind, path, value FROM ended e JOIN keys k ON k.cluster_id = e.cluster_id AND name[1:32] = job_id
    WHERE kind <> 'leader'
), freed AS (
    SELECT DISTINCT job_id, file_path, size_bytes FROM deleted d JOIN stored_files ON d.value = file_path
    WHERE d.kind IN ('graph', 'checkpoint') AND NOT EXISTS (
        SELECT 1 FROM kv_snapshot s WHERE s.value = file_path AND s.path NOT IN (SELECT path FROM deleted)
    )
)
SELECT job_id, (SELECT count(DISTINCT path) FROM deleted d WHERE d.job_id = e.job_id) AS keys_deleted,
       (SELECT count(*) FROM freed f WHERE f.job_id = e.job_id) AS files_deleted,
       (SELECT CAST(coalesce(sum(size_bytes), 0) AS BIGINT) FROM freed f WHERE f.job_id = e.job_id) AS bytes_freed
FROM ended e
