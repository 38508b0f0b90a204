WITH current AS (
    SELECT * FROM completed_checkpoints
    QUALIFY row_number() OVER (PARTITION BY job_id, checkpoint_id ORDER BY seq DESC) = 1
)
SELECT job_id, checkpoint_id, seq, state_bytes, CAST(len(operator_states) AS INT) AS operators FROM current
