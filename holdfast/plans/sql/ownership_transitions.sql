WITH changes AS (
    SELECT *, lag(holder) OVER w AS old_holder, lag(token) OVER w AS old_token
    FROM (SELECT DISTINCT * FROM leader_log) WINDOW w AS (PARTITION BY resource ORDER BY seq)
    QUALIFY holder IS DISTINCT FROM old_holder OR token IS DISTINCT FROM old_token
)
SELECT resource, seq, 'REVOKED' AS event, ts, old_holder AS holder, old_token AS token
FROM changes WHERE old_holder IS NOT NULL
UNION ALL
SELECT resource, seq, 'ACQUIRED', ts, holder, token FROM changes WHERE holder IS NOT NULL
