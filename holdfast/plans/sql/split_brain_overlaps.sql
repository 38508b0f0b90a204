WITH calls AS (SELECT DISTINCT seq, job_id, token FROM counter_calls WHERE op = 'NEXT' AND token IS NOT NULL),
spans AS (SELECT job_id, token, min(seq) AS starts, max(seq) AS ends FROM calls GROUP BY ALL),
pairs AS (
    SELECT a.job_id, a.token AS first_token, b.token AS second_token, b.starts AS from_seq,
           least(a.ends, b.ends) AS to_seq
    FROM spans a JOIN spans b ON a.job_id = b.job_id AND a.starts < b.starts AND b.starts <= a.ends
)
SELECT p.*, count(*) FILTER (token = first_token) AS first_calls, count(*) FILTER (token = second_token) AS second_calls
FROM pairs p JOIN calls c ON c.job_id = p.job_id AND seq BETWEEN from_seq AND to_seq GROUP BY ALL
