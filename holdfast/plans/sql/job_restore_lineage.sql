WITH RECURSIVE traced AS (
    SELECT job_id, if(restored_from IS NULL, 'FRESH', 'UNKNOWN_SOURCE') AS outcome, job_id AS origin_job,
           CAST(0 AS BIGINT) AS generations
    FROM job_catalog WHERE restored_from IS NULL OR restored_from NOT IN (SELECT job_id FROM job_catalog)
    UNION ALL
    SELECT j.job_id, outcome, origin_job, generations + 1 FROM traced t JOIN job_catalog j ON j.restored_from = t.job_id
)
SELECT job_id, coalesce(outcome, 'LOOP') AS outcome, origin_job, generations, family_size
FROM job_catalog LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY origin_job) AS family_size FROM traced) USING (job_id)
