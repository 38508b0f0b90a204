WITH calls AS (
    SELECT DISTINCT seq, job_id, op = 'NEXT' AS takes,
           coalesce(op = 'SHUTDOWN' AND job_status IN ('FINISHED', 'FAILED', 'CANCELED'), false) AS resets,
           CASE WHEN resets THEN 0 WHEN op = 'SET' THEN set_to END AS base
    FROM counter_calls
), segments AS (
    SELECT *, count(base) OVER w AS segment, 1 + count(*) FILTER (resets) OVER w AS life
    FROM calls WINDOW w AS (PARTITION BY job_id ORDER BY seq)
), replayed AS (
    SELECT *, coalesce(first_value(base) OVER w, 0) + count(*) FILTER (takes) OVER w AS next_id
    FROM segments WINDOW w AS (PARTITION BY job_id, segment ORDER BY seq)
)
SELECT job_id, last(r.next_id ORDER BY seq) AS next_id,
       coalesce(last(NOT resets ORDER BY seq) FILTER (takes OR base IS NOT NULL), false) AS present,
       count(*) FILTER (takes) AS issued, last(r.next_id - 1 ORDER BY seq) FILTER (takes) AS last_id
FROM replayed r GROUP BY job_id
