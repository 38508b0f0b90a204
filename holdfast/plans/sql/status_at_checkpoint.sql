SELECT c.seq, c.job_id, checkpoint_id, coalesce(nullif(op, 'CLEAR'), 'PENDING') AS status, s.seq AS status_seq
FROM (SELECT DISTINCT seq, job_id, checkpoint_id FROM completed_checkpoints) c
ASOF LEFT JOIN (SELECT DISTINCT * FROM status_calls WHERE op IN ('RUNNING', 'DONE', 'CLEAR')) s
ON s.job_id = c.job_id AND c.seq >= s.seq
WHERE status <> 'RUNNING'
