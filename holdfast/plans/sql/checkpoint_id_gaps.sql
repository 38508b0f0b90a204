SELECT job_id, lag(checkpoint_id) OVER w + 1 AS gap_start, checkpoint_id - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing, lag(ts) OVER w AS before_ts, ts AS after_ts
FROM (SELECT job_id, checkpoint_id, min(ts) AS ts FROM completed_checkpoints GROUP BY ALL)
WINDOW w AS (PARTITION BY job_id ORDER BY checkpoint_id)
QUALIFY missing > 0
