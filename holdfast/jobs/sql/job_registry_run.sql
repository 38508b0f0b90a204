WITH RECURSIVE calls AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY seq) AS turn
    FROM (SELECT DISTINCT * FROM status_calls WHERE op IN ('RUNNING', 'DONE', 'CLEAR'))
), blockers AS (
    SELECT DISTINCT c.seq, h.holder AS blocker
    FROM calls c JOIN (SELECT DISTINCT job_id, holder FROM calls) o ON o.job_id = c.job_id AND o.holder <> c.holder
    JOIN heartbeats h ON h.holder = o.holder AND h.ts BETWEEN c.ts - INTERVAL 10 SECOND AND c.ts
    WHERE c.op <> 'CLEAR' AND h.ok AND h.op <> 'DESTROY'
), states AS (
    SELECT job_id, CAST(0 AS BIGINT) AS turn, 'PENDING' AS status, CAST(NULL AS VARCHAR) AS owner,
           CAST(0 AS BIGINT) AS refused
    FROM (SELECT job_id FROM job_catalog UNION SELECT job_id FROM status_calls)
    UNION ALL
    SELECT s.job_id, c.turn,
           CASE WHEN op = 'CLEAR' THEN 'PENDING' WHEN blocker IS NULL THEN op ELSE status END,
           CASE WHEN op = 'CLEAR' THEN NULL WHEN blocker IS NULL THEN coalesce(holder, owner) ELSE owner END,
           refused + if(blocker IS NULL, 0, 1)
    FROM states s JOIN calls c ON c.job_id = s.job_id AND c.turn = s.turn + 1
    LEFT JOIN blockers b ON b.seq = c.seq AND blocker = owner
)
SELECT job_id, status, owner, refused FROM states
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY turn DESC) = 1
