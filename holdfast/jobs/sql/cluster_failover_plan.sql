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
), jobs AS (
    SELECT cluster_id, name[1:32] AS job_id,
           if(bool_or(k.kind = 'status'), max(value) FILTER (k.kind = 'status'), 'PENDING') AS status,
           if(bool_or(k.kind = 'counter'), max(value) FILTER (k.kind = 'counter'), '0') AS counter,
           bool_and(content IS NOT NULL) FILTER (k.kind = 'graph') AS graph_readable,
           bool_and(content IS NOT NULL) FILTER (k.kind = 'checkpoint') AS checkpoints_readable,
           max(TRY_CAST(name[33:] AS BIGINT)) FILTER (k.kind = 'checkpoint') AS latest
    FROM keys k LEFT JOIN stored_files ON value = file_path
    GROUP BY cluster_id, name[1:32] HAVING bool_or(k.kind = 'graph')
)
SELECT cluster_id, job_id, status,
       CASE WHEN regexp_full_match(counter, '[0-9]{1,18}') THEN CAST(counter AS BIGINT) END AS next_id,
       CASE WHEN status IS NULL OR status NOT IN ('PENDING', 'RUNNING', 'DONE') THEN 'BAD_STATUS'
            WHEN status = 'DONE' THEN 'SKIP' WHEN NOT graph_readable THEN 'BAD_GRAPH'
            WHEN NOT checkpoints_readable THEN 'BAD_CHECKPOINT' WHEN next_id IS NULL THEN 'BAD_COUNTER'
            WHEN latest IS NOT NULL THEN 'RESTORE' ELSE 'START_FRESH' END AS action,
       CASE action WHEN 'RESTORE' THEN latest END AS restore_version
FROM jobs
