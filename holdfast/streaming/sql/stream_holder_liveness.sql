WITH clock AS (
    SELECT max(received_at) - INTERVAL 10 MINUTE AS frontier FROM heartbeats
), beats AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY holder ORDER BY ts) + INTERVAL 10 SECOND, true) AS opens
    FROM (
        SELECT DISTINCT holder, ts, frontier FROM heartbeats, clock
        WHERE ok AND op <> 'DESTROY' AND abs(epoch_us(ts) - epoch_us(received_at)) <= 600000000 AND ts < frontier
    )
), sessions AS (
    SELECT holder, min(ts) AS started_at, max(ts) AS last_seen, max(ts) + INTERVAL 10 SECOND < frontier AS lapsed
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY holder ORDER BY ts) AS session FROM beats)
    GROUP BY holder, session, frontier
)
SELECT holder, count(*) FILTER (lapsed) AS lapses, max(last_seen) AS last_seen,
       max(started_at) FILTER (NOT lapsed) AS alive_since
FROM sessions GROUP BY holder
