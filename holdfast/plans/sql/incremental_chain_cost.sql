WITH RECURSIVE current AS (
    SELECT * FROM completed_checkpoints
    QUALIFY row_number() OVER (PARTITION BY job_id, checkpoint_id ORDER BY seq DESC) = 1
), chains AS (
    SELECT job_id, checkpoint_id, checkpoint_id AS root_id, CAST(1 AS BIGINT) AS chain_length,
           coalesce(state_bytes, 0) AS chain_bytes, base_id IS NULL AS complete
    FROM current c
    WHERE NOT EXISTS (
        SELECT 1 FROM current b WHERE b.job_id = c.job_id AND b.checkpoint_id = c.base_id AND c.base_id < c.checkpoint_id
    )
    UNION ALL
    SELECT c.job_id, c.checkpoint_id, root_id, chain_length + 1, chain_bytes + coalesce(c.state_bytes, 0), complete
    FROM chains b JOIN current c ON b.job_id = c.job_id AND b.checkpoint_id = c.base_id AND c.base_id < c.checkpoint_id
)
SELECT * FROM chains
