SELECT job_id, cluster_id, coalesce(nullif(op, 'CLEAR'), 'PENDING') AS status
FROM job_catalog LEFT JOIN (
    SELECT job_id, arg_max(op, seq) AS op FROM status_calls WHERE op IN ('RUNNING', 'DONE', 'CLEAR') GROUP BY job_id
) USING (job_id)
