WITH additions AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY seq DESC) <= 3 AS retained
    FROM (SELECT DISTINCT seq, job_id, checkpoint_id FROM completed_checkpoints)
)
SELECT job_id, list(checkpoint_id ORDER BY seq) FILTER (retained) AS retained_ids,
       arg_max(checkpoint_id, seq) AS latest_id, count(*) FILTER (NOT retained) AS evicted
FROM additions GROUP BY job_id
