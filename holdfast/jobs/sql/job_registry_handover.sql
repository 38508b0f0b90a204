WITH RECURSIVE calls AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY seq) AS turn FROM (SELECT DISTINCT * FROM status_calls)
), blockers AS (
    SELECT DISTINCT c.seq, h.holder AS blocker
    FROM calls c JOIN (SELECT DISTINCT job_id, holder FROM calls) o ON o.job_id = c.job_id AND o.holder <> c.holder
    JOIN heartbeats h ON h.holder = o.holder AND h.ts BETWEEN c.ts - INTERVAL 10 SECOND AND c.ts
    WHERE h.ok AND h.op <> 'DESTROY'
), states AS (
    SELECT DISTINCT job_id, CAST(0 AS BIGINT) AS turn, CAST(NULL AS BIGINT) AS seq, '' AS reply, 'PENDING' AS status,
           CAST(NULL AS VARCHAR) AS owner
    FROM calls
    UNION ALL
    SELECT s.job_id, c.turn, c.seq,
           CASE WHEN op = 'CLEAR' THEN 'CLEARED' WHEN op = 'GET' THEN 'READ'
                WHEN op NOT IN ('RUNNING', 'DONE') THEN 'IGNORED'
                WHEN blocker IS NULL THEN 'STORED' ELSE 'REFUSED' END AS answer,
           CASE answer WHEN 'CLEARED' THEN 'PENDING' WHEN 'STORED' THEN op ELSE status END,
           CASE answer WHEN 'CLEARED' THEN NULL WHEN 'STORED' THEN coalesce(holder, owner) ELSE owner END
    FROM states s JOIN calls c ON c.job_id = s.job_id AND c.turn = s.turn + 1
    LEFT JOIN blockers b ON b.seq = c.seq AND blocker = owner
)
SELECT seq, job_id, reply, status, owner FROM states WHERE turn > 0
