WITH current AS (
    SELECT * FROM completed_checkpoints
    QUALIFY row_number() OVER (PARTITION BY job_id, checkpoint_id ORDER BY seq DESC) = 1
), fenced AS (
    SELECT job_id, checkpoint_id, coalesce(l.holder IS NOT NULL AND l.token = c.token, false) AS trusted,
           max(checkpoint_id) FILTER (trusted) OVER (PARTITION BY job_id) AS trusted_id
    FROM current c ASOF LEFT JOIN (SELECT DISTINCT * FROM leader_log) l ON l.resource = c.job_id AND c.seq >= l.seq
)
SELECT job_id, max(checkpoint_id) AS latest_id, trusted_id, count(*) FILTER (NOT trusted) AS untrusted,
       count(*) FILTER (trusted_id IS NULL OR checkpoint_id > trusted_id) AS skipped
FROM fenced GROUP BY job_id, trusted_id
