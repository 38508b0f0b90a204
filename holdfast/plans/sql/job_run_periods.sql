WITH calls AS (
    SELECT *, op = 'RUNNING' AND op IS DISTINCT FROM lag(op) OVER w AS opens,
           lead(op) OVER w AS next_op, lead(ts) OVER w AS next_ts
    FROM (SELECT DISTINCT * FROM status_calls WHERE op IN ('RUNNING', 'DONE', 'CLEAR'))
    WINDOW w AS (PARTITION BY job_id ORDER BY seq)
)
SELECT job_id, run_no, first(ts ORDER BY seq) AS started_at, count(*) - 1 AS restarts,
       count(DISTINCT holder) AS holders, last(next_op ORDER BY seq) AS ended_by,
       last(next_ts ORDER BY seq) AS ended_at, epoch_us(ended_at) - epoch_us(started_at) AS duration_us
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY job_id ORDER BY seq) AS run_no FROM calls)
WHERE op = 'RUNNING' GROUP BY job_id, run_no
