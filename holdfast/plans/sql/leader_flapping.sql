WITH acquisitions AS (
    SELECT * FROM (SELECT DISTINCT * FROM leader_log)
    WINDOW w AS (PARTITION BY resource ORDER BY seq)
    QUALIFY holder IS NOT NULL
        AND (holder IS DISTINCT FROM lag(holder) OVER w OR token IS DISTINCT FROM lag(token) OVER w)
), bursts AS (
    SELECT a.resource, a.ts, count(*) AS size, count(DISTINCT b.holder) AS holders
    FROM acquisitions a JOIN acquisitions b ON a.resource = b.resource AND b.ts BETWEEN a.ts - INTERVAL 5 MINUTE AND a.ts
    GROUP BY a.resource, a.seq, a.ts
)
SELECT resource, count(*) OVER (PARTITION BY resource) AS acquisitions, size AS peak, ts AS peak_at,
       holders AS peak_holders
FROM bursts QUALIFY row_number() OVER (PARTITION BY resource ORDER BY size DESC, ts) = 1 AND size >= 4
