WITH acquisitions AS (
    SELECT * FROM (SELECT DISTINCT * FROM leader_log)
    WINDOW w AS (PARTITION BY resource ORDER BY seq)
    QUALIFY holder IS NOT NULL
        AND (holder IS DISTINCT FROM lag(holder) OVER w OR token IS DISTINCT FROM lag(token) OVER w)
), takeovers AS (
    SELECT * FROM acquisitions WHERE resource IN (SELECT job_id FROM job_catalog)
    QUALIFY row_number() OVER (PARTITION BY resource ORDER BY seq) > 1
)
SELECT resource AS job_id, t.seq, t.ts, checkpoint_id, epoch_us(t.ts) - epoch_us(triggered_at) AS lost_us
FROM takeovers t LEFT JOIN completed_checkpoints c ON c.job_id = t.resource AND c.seq < t.seq
QUALIFY row_number() OVER (PARTITION BY t.seq ORDER BY checkpoint_id DESC, c.seq DESC) = 1
