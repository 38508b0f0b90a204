WITH current AS (
    SELECT * FROM completed_checkpoints
    QUALIFY row_number() OVER (PARTITION BY job_id, checkpoint_id ORDER BY seq DESC) = 1
)
SELECT job_id, checkpoint_id, seq, state_bytes,
       lead(checkpoint_id, 3) OVER (PARTITION BY job_id ORDER BY checkpoint_id) AS evicted_by
FROM current QUALIFY evicted_by IS NOT NULL
