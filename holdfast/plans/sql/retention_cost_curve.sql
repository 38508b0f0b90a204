WITH current AS (
    SELECT * FROM completed_checkpoints
    QUALIFY row_number() OVER (PARTITION BY job_id, checkpoint_id ORDER BY seq DESC) = 1
), ranked AS (
    SELECT j.cluster_id, job_id, state_bytes,
           row_number() OVER (PARTITION BY job_id ORDER BY checkpoint_id DESC) AS recency
    FROM current JOIN job_catalog j USING (job_id)
)
SELECT cluster_id, CAST(n AS INT) AS retention, count(*) FILTER (recency <= n) AS kept,
       CAST(sum(coalesce(state_bytes, 0)) FILTER (recency <= n) AS BIGINT) AS kept_bytes,
       count(DISTINCT job_id) FILTER (recency > n) AS trimmed_jobs
FROM ranked, range(1, 11) limits (n) GROUP BY cluster_id, n
