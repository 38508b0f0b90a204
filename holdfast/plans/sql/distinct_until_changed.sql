SELECT resource, seq, ts, address, token
FROM (
    SELECT DISTINCT resource, seq, ts, coalesce(address, 'unknown') AS address, token
    FROM leader_log WHERE holder IS NOT NULL
)
WINDOW w AS (PARTITION BY resource ORDER BY seq)
QUALIFY address IS DISTINCT FROM lag(address) OVER w OR token IS DISTINCT FROM lag(token) OVER w
