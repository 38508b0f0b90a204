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
)
SELECT * FROM sessions
