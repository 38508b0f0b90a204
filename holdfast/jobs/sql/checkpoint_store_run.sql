WITH current AS (
    SELECT * FROM completed_checkpoints
    QUALIFY row_number() OVER (PARTITION BY job_id, checkpoint_id ORDER BY seq DESC) = 1
)
SELECT job_id, checkpoint_id, CAST(row_number() OVER (PARTITION BY job_id ORDER BY seq DESC) AS INT) AS recency, seq,
       concat_ws('/', job_id, checkpoint_id, seq) AS payload_id, state_bytes
FROM current LEFT JOIN job_catalog j USING (job_id) LEFT JOIN ha_clusters c ON c.cluster_id = j.cluster_id
QUALIFY recency <= coalesce(max_retained, 1)
