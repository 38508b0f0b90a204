WITH calls AS (
    SELECT n.*, c.seq AS checkpoint_seq, c.checkpoint_id
    FROM (SELECT DISTINCT seq, job_id, ts FROM counter_calls WHERE op = 'NEXT') n
    ASOF LEFT JOIN (SELECT DISTINCT seq, job_id, checkpoint_id FROM completed_checkpoints) c
    ON c.job_id = n.job_id AND n.seq >= c.seq
)
SELECT seq, job_id, ts, first_value(ts) OVER w AS stalled_since, checkpoint_id AS last_checkpoint_id
FROM calls WINDOW w AS (PARTITION BY job_id, checkpoint_seq ORDER BY seq)
QUALIFY row_number() OVER w = 5
