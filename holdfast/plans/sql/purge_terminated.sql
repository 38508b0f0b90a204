SELECT seq, job_id, checkpoint_id, ts, state_bytes FROM completed_checkpoints
WHERE job_id NOT IN (SELECT job_id FROM job_catalog WHERE last_status IN ('FINISHED', 'FAILED', 'CANCELED'))
