WITH current AS (
    SELECT * FROM completed_checkpoints
    QUALIFY row_number() OVER (PARTITION BY job_id, checkpoint_id ORDER BY seq DESC) = 1
)
SELECT job_id, checkpoint_id,
       CAST(row_number() OVER (PARTITION BY job_id ORDER BY checkpoint_id DESC) AS INT) AS recency,
       seq, ts, state_bytes
FROM current QUALIFY recency <= 3
