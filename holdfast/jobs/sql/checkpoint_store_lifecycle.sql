WITH allowed AS (
    SELECT k.*, coalesce(max_retained, 1) AS retention,
           coalesce(last_status IN ('FINISHED', 'FAILED', 'CANCELED'), false) AS ended
    FROM completed_checkpoints k LEFT JOIN job_catalog j USING (job_id)
    LEFT JOIN ha_clusters c ON c.cluster_id = j.cluster_id
    WHERE retention >= 1
), current AS (
    SELECT * FROM allowed, (VALUES (true), (false)) phases (at_handover)
    WHERE NOT at_handover OR ts < TIMESTAMP '2025-03-08 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY at_handover, job_id, checkpoint_id ORDER BY seq DESC) = 1
), held AS (
    SELECT * FROM current QUALIFY row_number() OVER (PARTITION BY at_handover, job_id ORDER BY seq DESC) <= retention
)
SELECT job_id, count(*) FILTER (at_handover) AS recovered, max(checkpoint_id) FILTER (at_handover) AS restore_version,
       arg_max_null(state_bytes, checkpoint_id) FILTER (at_handover) AS restore_bytes,
       count(*) FILTER (ended AND NOT at_handover) AS retired,
       coalesce(list(checkpoint_id ORDER BY checkpoint_id) FILTER (NOT ended AND NOT at_handover), []) AS kept_ids
FROM held GROUP BY job_id
