SELECT seq, job_id, checkpoint_id, lead(checkpoint_id, 3) OVER w AS evicted_by, lead(ts, 3) OVER w AS evicted_at
FROM (SELECT DISTINCT seq, job_id, checkpoint_id, ts FROM completed_checkpoints)
WINDOW w AS (PARTITION BY job_id ORDER BY seq)
QUALIFY evicted_by IS NOT NULL
