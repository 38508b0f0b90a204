WITH beats AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY holder ORDER BY ts) + INTERVAL 10 SECOND, true) AS opens
    FROM (
        SELECT DISTINCT holder, ts FROM heartbeats
        WHERE ok AND op <> 'DESTROY'
    )
), sessions AS (
    SELECT holder, min(ts) AS started_at, max(ts) AS last_seen, max(ts) + INTERVAL 10 SECOND AS expires_at,
           count(*) AS beats
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY holder ORDER BY ts) AS session FROM beats)
    GROUP BY holder, session
), states AS (
    SELECT *, row_number() OVER w AS place, lead(ts) OVER w AS next_ts
    FROM (SELECT DISTINCT * FROM leader_log) WINDOW w AS (PARTITION BY resource ORDER BY ts, seq)
), held AS (
    SELECT s.holder, expires_at AS lapsed_at, resource, place
    FROM sessions s JOIN states l ON l.holder = s.holder AND l.ts <= expires_at
    WHERE expires_at < (SELECT max(ts) FROM heartbeats) AND (next_ts IS NULL OR next_ts > expires_at)
)
SELECT h.holder, lapsed_at, h.resource,
       first(l.ts ORDER BY l.place) FILTER (l.holder IS DISTINCT FROM h.holder) AS freed_at,
       first(l.holder ORDER BY l.place) FILTER (l.holder <> h.holder) AS successor
FROM held h LEFT JOIN states l ON l.resource = h.resource AND l.place > h.place
GROUP BY h.holder, lapsed_at, h.resource
